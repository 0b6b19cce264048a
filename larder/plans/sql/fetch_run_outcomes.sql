-- uses: attempts
WITH pp AS (
  SELECT run_id, page, count(*) AS attempts,
         bool_or(coalesce(status_code = 200, false)) AS ok,
         count(*) FILTER (WHERE status_code = 503 OR timed_out) AS retryable,
         bool_or(coalesce(status_code <> 200 AND status_code <> 503, false)) AS hard_error,
         coalesce(sum(CASE WHEN status_code = 503 OR timed_out THEN CAST(pow(2, attempt - 1) AS BIGINT) END), 0) AS wait_s
  FROM attempts GROUP BY run_id, page
),
pr AS (
  SELECT run_id, count(*) FILTER (WHERE ok) AS pages_ok, sum(attempts) AS attempts, sum(wait_s) AS retry_wait_s,
         min(page) FILTER (WHERE NOT ok AND retryable >= 5) AS gave_up_page,
         min(page) FILTER (WHERE NOT ok AND hard_error) AS aborted_page,
         list(page) FILTER (WHERE ok) AS ok_pages
  FROM pp GROUP BY run_id
),
j AS (
  SELECT r.run_id, r.n_pages, pr.*,
    CASE WHEN r.n_pages = 0 THEN 'no_pages'
         WHEN list_has_all(coalesce(pr.ok_pages, []), generate_series(1, r.n_pages)) THEN 'succeeded'
         WHEN pr.gave_up_page IS NOT NULL THEN 'gave_up'
         WHEN pr.aborted_page IS NOT NULL THEN 'aborted'
         ELSE 'incomplete' END AS outcome
  FROM ingest_runs r LEFT JOIN pr ON pr.run_id = r.run_id
)
SELECT run_id, n_pages, outcome, CAST(coalesce(pages_ok, 0) AS BIGINT) AS pages_ok,
       CAST(coalesce(attempts, 0) AS BIGINT) AS attempts, CAST(coalesce(retry_wait_s, 0) AS BIGINT) AS retry_wait_s,
       CAST(CASE outcome WHEN 'gave_up' THEN gave_up_page WHEN 'aborted' THEN aborted_page END AS INTEGER) AS failed_page
FROM j
