stg AS (
  SELECT id AS product_id, product_name, brands, categories, quantity,
         nutriscore_grade, ecoscore_grade, countries_tags AS countries_sold, stores,
         make_timestamp(created_t * 1000000) AS creation_at,
         make_timestamp(last_modified_t * 1000000) AS last_modified_at,
         timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS ingested_at
  FROM raw_products
  WHERE id IS NOT NULL
)
