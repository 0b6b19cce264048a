pages AS (
  SELECT page_id, run_id, page, attempt_id, body,
         CASE WHEN body IS NULL OR regexp_replace(body, '\s', '', 'g') = '' THEN 'empty'
              WHEN NOT json_valid(body) THEN 'invalid'
              WHEN json_type(body) <> 'OBJECT' THEN 'invalid'
              WHEN NOT json_exists(body, '$.products') THEN 'no_products'
              WHEN json_type(body, '$.products') = 'NULL' THEN 'products_null'
              WHEN json_type(body, '$.products') = 'ARRAY' THEN 'ok'
              ELSE 'invalid' END AS body_state
  FROM api_pages
),
elements AS (
  SELECT page_id, run_id, page, CAST(i - 1 AS INTEGER) AS record_index, e
  FROM (SELECT page_id, run_id, page, CAST(json_extract(body, '$.products') AS JSON[]) AS arr
        FROM pages WHERE body_state = 'ok') t,
       LATERAL (SELECT unnest(arr) AS e, unnest(generate_series(1, len(arr))) AS i)
)
