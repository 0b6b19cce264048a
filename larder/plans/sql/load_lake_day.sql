SELECT id, product_name, brands, categories, quantity, nutriscore_grade, ecoscore_grade, countries_tags,
       stores, created_t, last_modified_t, ingested_at
FROM raw_products
UNION ALL
SELECT id, product_name, brands, categories, quantity, nutriscore_grade, ecoscore_grade, countries_tags,
       stores, created_t, last_modified_t, ingested_at
FROM raw_products
WHERE CAST(timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS DATE) = DATE '2025-11-18'
