-- uses: pages
SELECT page_id, run_id, page, body_state,
       CASE body_state WHEN 'ok' THEN CAST(json_array_length(body, '$.products') AS BIGINT)
                       WHEN 'no_products' THEN CAST(0 AS BIGINT) END AS n_records
FROM pages
