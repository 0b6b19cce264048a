-- uses: attempts
WITH rated AS (
  SELECT attempt_id, run_id, requested_at AS t, timed_out OR coalesce(status_code = 503, false) AS failed FROM attempts
),
steps AS (
  SELECT *, lead(t) OVER w AS next_t, lead(failed) OVER w AS next_failed,
         CASE WHEN failed AND lag(failed) OVER w AND t <= lag(t) OVER w + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS begins
  FROM rated WINDOW w AS (ORDER BY t, attempt_id)
),
series AS (
  SELECT *, sum(begins) OVER (ORDER BY t, attempt_id ROWS UNBOUNDED PRECEDING) AS span FROM steps
)
SELECT arg_min(attempt_id, (t, attempt_id)) AS first_attempt_id,
       timezone('UTC', list_sort(list(t))[5]) AS opened_at,
       timezone('UTC', CASE WHEN NOT arg_max(coalesce(next_failed, true), (t, attempt_id))
                             AND arg_max(coalesce(next_t, 'infinity'), (t, attempt_id)) <= max(t) + INTERVAL 1 HOUR
            THEN arg_max(coalesce(next_t, 'infinity'), (t, attempt_id)) ELSE max(t) + INTERVAL 1 HOUR END) AS closed_at,
       count(*) AS n_failures, count(DISTINCT run_id) AS n_runs
FROM series WHERE failed GROUP BY span HAVING count(*) >= 5
