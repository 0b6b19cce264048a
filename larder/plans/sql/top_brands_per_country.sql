-- uses: stg snap
WITH pc AS (
  SELECT product_id,
         unnest(list_distinct(list_transform(list_filter(countries_sold, lambda c: c IS NOT NULL),
                                             lambda c: regexp_replace(c, 'en:', '', 'g')))) AS country
  FROM snap
),
pb AS (
  SELECT DISTINCT product_id, lower(b) AS brand_key FROM (
    SELECT product_id, unnest(list_filter(list_transform(string_split(brands, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '')) AS b
    FROM snap)
),
counts AS (
  SELECT country, brand_key, count(DISTINCT pc.product_id) AS n_products
  FROM pc JOIN pb ON pc.product_id = pb.product_id GROUP BY country, brand_key
)
SELECT country, CAST(rank AS INTEGER) AS rank, brand_key, n_products FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY n_products DESC, brand_key ASC) AS rank FROM counts)
WHERE rank <= 10
