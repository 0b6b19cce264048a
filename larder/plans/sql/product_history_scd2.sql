-- uses: stg history
SELECT product_id, version, product_name, brands, categories, nutriscore_grade, ecoscore_grade, countries_sold,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM history
