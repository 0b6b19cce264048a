-- uses: stg
SELECT product_id, product_name, brands,
       string_split(categories, ',')[1] AS primary_category, quantity, nutriscore_grade,
       coalesce(regexp_replace(countries_sold[1], 'en:', '', 'g'), 'unknown') AS primary_country,
       CAST(len(countries_sold) AS INTEGER) AS nb_countries
FROM stg
