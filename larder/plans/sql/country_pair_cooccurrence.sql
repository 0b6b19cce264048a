-- uses: stg snap
WITH pc AS (
  SELECT DISTINCT product_id,
         unnest(list_distinct(list_transform(list_filter(countries_sold, lambda c: c IS NOT NULL),
                                             lambda c: regexp_replace(c, 'en:', '', 'g')))) AS country
  FROM snap
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_products
FROM pc a JOIN pc b ON a.product_id = b.product_id AND a.country < b.country
GROUP BY a.country, b.country
