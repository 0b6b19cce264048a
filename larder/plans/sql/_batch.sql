firsts AS (
  SELECT run_id, page, arg_min(page_id, page_id) AS page_id, arg_min(body_state, page_id) AS body_state,
         arg_min(body, page_id) AS body
  FROM pages GROUP BY run_id, page
),
run_pages AS (
  SELECT f.*, r.n_pages, r.started_at FROM firsts f JOIN ingest_runs r ON r.run_id = f.run_id
  WHERE f.page BETWEEN 1 AND r.n_pages
),
run_stats AS (
  SELECT r.run_id, r.n_pages, r.started_at,
         count(p.page) AS received,
         count(*) FILTER (WHERE p.body_state NOT IN ('ok', 'no_products')) AS bad,
         coalesce(sum(CASE WHEN p.body_state = 'ok' THEN json_array_length(p.body, '$.products') END), 0) AS n
  FROM ingest_runs r LEFT JOIN run_pages p ON p.run_id = r.run_id
  GROUP BY r.run_id, r.n_pages, r.started_at
),
chosen AS (
  SELECT run_id, started_at,
         strftime(timezone('UTC', started_at), '%Y-%m-%dT%H:%M:%S')
           || CASE WHEN microsecond(timezone('UTC', started_at)) % 1000000 <> 0
                   THEN '.' || lpad(CAST(microsecond(timezone('UTC', started_at)) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
           || '+00:00' AS stamp,
         CAST(timezone('UTC', started_at) AS DATE) AS d
  FROM run_stats WHERE received = n_pages AND bad = 0 AND n > 0 AND n_pages > 0
  ORDER BY run_id LIMIT 1
),
batch_elements AS (
  SELECT e.* FROM elements e JOIN run_pages p ON p.page_id = e.page_id JOIN chosen c ON c.run_id = p.run_id
),
batch AS (
  SELECT json_extract_string(e, '$.id') AS id,
         json_extract_string(e, '$.product_name') AS product_name,
         json_extract_string(e, '$.brands') AS brands,
         json_extract_string(e, '$.categories') AS categories,
         json_extract_string(e, '$.quantity') AS quantity,
         json_extract_string(e, '$.nutriscore_grade') AS nutriscore_grade,
         json_extract_string(e, '$.ecoscore_grade') AS ecoscore_grade,
         CASE WHEN json_type(e, '$.countries_tags') = 'ARRAY'
              THEN list_transform(CAST(json_extract(e, '$.countries_tags') AS JSON[]), lambda x: json_extract_string(x, '$')) END AS countries_tags,
         json_extract_string(e, '$.stores') AS stores,
         TRY_CAST(json_extract_string(e, '$.created_t') AS BIGINT) AS created_t,
         TRY_CAST(json_extract_string(e, '$.last_modified_t') AS BIGINT) AS last_modified_t,
         (SELECT stamp FROM chosen) AS ingested_at
  FROM batch_elements
)
