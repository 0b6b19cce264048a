SELECT id, product_name, brands, categories, quantity, nutriscore_grade, ecoscore_grade, countries_tags,
       stores, created_t, last_modified_t, ingested_at
FROM raw_products
