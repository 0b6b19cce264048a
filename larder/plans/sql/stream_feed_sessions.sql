-- uses: attempts
WITH steps AS (
  SELECT *, CASE WHEN requested_at <= lag(requested_at) OVER w + INTERVAL 60 SECONDS THEN 0 ELSE 1 END AS begins
  FROM attempts WINDOW w AS (ORDER BY requested_at, attempt_id)
),
spans AS (
  SELECT *, sum(begins) OVER (ORDER BY requested_at, attempt_id ROWS UNBOUNDED PRECEDING) AS span FROM steps
)
SELECT timezone('UTC', min(requested_at)) AS started_at, timezone('UTC', max(requested_at)) AS last_requested_at,
       count(*) AS n_attempts, count(DISTINCT run_id) AS n_runs,
       count(*) FILTER (WHERE timed_out OR coalesce(status_code = 503, false)) AS n_failed
FROM spans GROUP BY span
