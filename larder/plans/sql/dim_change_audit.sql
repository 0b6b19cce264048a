-- uses: stg
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY product_id ORDER BY last_modified_at DESC NULLS LAST, ingested_at DESC,
                    product_name ASC NULLS FIRST, brands ASC NULLS FIRST, categories ASC NULLS FIRST,
                    quantity ASC NULLS FIRST, nutriscore_grade ASC NULLS FIRST, ecoscore_grade ASC NULLS FIRST,
                    countries_sold ASC NULLS FIRST, stores ASC NULLS FIRST, creation_at ASC NULLS FIRST) AS rn
  FROM stg
),
ranked_before AS (
  SELECT *,
         row_number() OVER (PARTITION BY product_id ORDER BY last_modified_at DESC NULLS LAST, ingested_at DESC,
                    product_name ASC NULLS FIRST, brands ASC NULLS FIRST, categories ASC NULLS FIRST,
                    quantity ASC NULLS FIRST, nutriscore_grade ASC NULLS FIRST, ecoscore_grade ASC NULLS FIRST,
                    countries_sold ASC NULLS FIRST, stores ASC NULLS FIRST, creation_at ASC NULLS FIRST) AS rn
  FROM stg WHERE ingested_at < TIMESTAMP '2026-02-01 00:00:00'
),
a AS (
  SELECT product_id, product_name, brands, string_split(categories, ',')[1] AS primary_category, nutriscore_grade, ecoscore_grade,
         coalesce(regexp_replace(countries_sold[1], 'en:', '', 'g'), 'unknown') AS primary_country, len(countries_sold) AS nb_countries
  FROM ranked WHERE rn = 1
),
b AS (
  SELECT product_id, product_name, brands, string_split(categories, ',')[1] AS primary_category, nutriscore_grade, ecoscore_grade,
         coalesce(regexp_replace(countries_sold[1], 'en:', '', 'g'), 'unknown') AS primary_country, len(countries_sold) AS nb_countries
  FROM ranked_before WHERE rn = 1
),
cmp AS (
  SELECT a.product_id, b.product_id IS NULL AS added,
         list_sort(list_filter([
           CASE WHEN a.product_name IS DISTINCT FROM b.product_name THEN 'product_name' END,
           CASE WHEN a.brands IS DISTINCT FROM b.brands THEN 'brands' END,
           CASE WHEN a.primary_category IS DISTINCT FROM b.primary_category THEN 'primary_category' END,
           CASE WHEN a.nutriscore_grade IS DISTINCT FROM b.nutriscore_grade THEN 'nutriscore_grade' END,
           CASE WHEN a.ecoscore_grade IS DISTINCT FROM b.ecoscore_grade THEN 'ecoscore_grade' END,
           CASE WHEN a.primary_country IS DISTINCT FROM b.primary_country THEN 'primary_country' END,
           CASE WHEN a.nb_countries IS DISTINCT FROM b.nb_countries THEN 'nb_countries' END
         ], lambda x: x IS NOT NULL)) AS changed
  FROM a LEFT JOIN b ON a.product_id = b.product_id
)
SELECT product_id, CASE WHEN added THEN 'added' ELSE 'changed' END AS status,
       CASE WHEN added THEN CAST([] AS VARCHAR[]) ELSE changed END AS changed_columns
FROM cmp WHERE added OR len(changed) > 0
