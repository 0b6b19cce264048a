-- uses: lakerows
SELECT id, product_name, brands, categories, quantity, nutriscore_grade, ecoscore_grade, countries_tags,
       stores, created_t, last_modified_t, ingested_at,
       strftime(d, '%Y') AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day
FROM lakerows
