SELECT id, product_name, brands, categories, quantity, nutriscore_grade, ecoscore_grade, countries_tags,
       stores, created_t, last_modified_t, ingested_at, count(*) AS n_copies
FROM raw_products
GROUP BY ALL
HAVING count(*) > 1
