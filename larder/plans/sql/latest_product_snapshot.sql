-- uses: stg snap
SELECT product_id, product_name, brands, categories, quantity, nutriscore_grade, ecoscore_grade,
       countries_sold, stores, creation_at, last_modified_at, ingested_at, n_rows
FROM snap
