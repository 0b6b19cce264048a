-- uses: pages attempts
WITH wanted AS (
  SELECT run_id, CAST(unnest(generate_series(1, n_pages)) AS INTEGER) AS page FROM ingest_runs WHERE n_pages > 0
),
tried AS (
  SELECT run_id, page, count(DISTINCT attempt_id) AS attempts, bool_or(coalesce(status_code = 200, false)) AS answered
  FROM attempts GROUP BY run_id, page
),
bodies AS (
  SELECT run_id, page, bool_or(body_state IN ('ok', 'no_products')) AS usable FROM pages GROUP BY run_id, page
)
SELECT w.run_id, w.page,
       CASE WHEN b.usable IS NOT NULL THEN 'bad_body' WHEN t.answered THEN 'no_body'
            WHEN t.attempts > 0 THEN 'no_answer' ELSE 'not_requested' END AS reason,
       coalesce(t.attempts, 0) AS attempts
FROM wanted w LEFT JOIN tried t USING (run_id, page) LEFT JOIN bodies b USING (run_id, page)
WHERE NOT coalesce(b.usable, false)
