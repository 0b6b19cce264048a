lakerows AS (
  SELECT id, product_name, brands, categories, quantity, nutriscore_grade, ecoscore_grade, countries_tags,
         stores, created_t, last_modified_t, ingested_at,
         timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS ts,
         CAST(timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS DATE) AS d
  FROM raw_products
)
