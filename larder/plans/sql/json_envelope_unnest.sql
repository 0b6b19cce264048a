-- uses: pages
SELECT page_id, run_id, page, record_index,
       json_extract_string(e, '$.id') AS id,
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
       TRY_CAST(json_extract_string(e, '$.last_modified_t') AS BIGINT) AS last_modified_t
FROM elements
