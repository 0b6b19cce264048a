accepted AS (
  SELECT unnest(accepted_values) AS grade FROM quality_rules
  WHERE model = 'dim_products' AND column_name = 'nutriscore_grade' AND rule = 'accepted_values'
),
records AS (
  SELECT json_extract_string(e, '$.id') AS id,
         json_extract_string(e, '$.product_name') AS product_name,
         json_extract_string(e, '$.brands') AS brands,
         json_extract_string(e, '$.categories') AS categories,
         json_extract_string(e, '$.quantity') AS quantity,
         json_extract_string(e, '$.nutriscore_grade') AS found,
         lower(regexp_replace(found, '^\s+|\s+$', '', 'g')) AS tidy,
         json_extract_string(e, '$.ecoscore_grade') AS ecoscore_grade,
         CASE WHEN json_type(e, '$.countries_tags') = 'ARRAY'
              THEN list_transform(CAST(json_extract(e, '$.countries_tags') AS JSON[]), lambda x: json_extract_string(x, '$')) END AS countries_tags,
         json_extract_string(e, '$.stores') AS stores,
         TRY_CAST(json_extract_string(e, '$.created_t') AS BIGINT) AS created_t,
         TRY_CAST(json_extract_string(e, '$.last_modified_t') AS BIGINT) AS last_modified_t,
         received_at AS ingested_at
  FROM elements JOIN api_pages USING (page_id)
),
raw_products AS (
  SELECT * EXCLUDE (found, tidy), CASE WHEN found IN (SELECT grade FROM accepted) THEN found ELSE tidy END AS nutriscore_grade
  FROM records
  WHERE found IS NULL OR found IN (SELECT grade FROM accepted) OR tidy IN (SELECT grade FROM accepted)
)
