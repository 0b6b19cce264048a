-- uses: stg snap
WITH pieces AS (
  SELECT product_id,
         list_filter(list_transform(string_split(categories, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '') AS ps
  FROM snap
),
exploded AS (
  SELECT product_id, unnest(ps) AS category, unnest(generate_series(1, len(ps))) AS level FROM pieces
)
SELECT category, count(DISTINCT product_id) AS n_products, CAST(min(level) AS INTEGER) AS min_level
FROM exploded GROUP BY category
