dimcur AS (
  SELECT product_id, product_name, brands,
         string_split(categories, ',')[1] AS primary_category,
         nutriscore_grade, ecoscore_grade,
         coalesce(regexp_replace(countries_sold[1], 'en:', '', 'g'), 'unknown') AS primary_country,
         CAST(len(countries_sold) AS BIGINT) AS nb_countries
  FROM snap
)
