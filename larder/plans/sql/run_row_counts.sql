-- uses: pages
WITH firsts AS (
  SELECT run_id, page, arg_min(body_state, page_id) AS body_state, arg_min(body, page_id) AS body
  FROM pages GROUP BY run_id, page
),
inr AS (
  SELECT f.*, r.n_pages FROM firsts f JOIN ingest_runs r ON r.run_id = f.run_id WHERE f.page BETWEEN 1 AND r.n_pages
),
pr AS (
  SELECT run_id, count(*) AS pages_received,
         sum(CASE body_state WHEN 'ok' THEN json_array_length(body, '$.products') WHEN 'no_products' THEN 0 END) AS records_fetched,
         count(*) FILTER (WHERE body_state NOT IN ('ok', 'no_products')) AS bad_pages
  FROM inr GROUP BY run_id
)
SELECT r.run_id, r.n_pages, CAST(coalesce(pages_received, 0) AS BIGINT) AS pages_received,
       CAST(coalesce(records_fetched, 0) AS BIGINT) AS records_fetched, CAST(coalesce(bad_pages, 0) AS BIGINT) AS bad_pages,
       coalesce(pages_received, 0) = r.n_pages AND coalesce(bad_pages, 0) = 0 AND coalesce(records_fetched, 0) > 0 AS writable
FROM ingest_runs r LEFT JOIN pr ON pr.run_id = r.run_id
