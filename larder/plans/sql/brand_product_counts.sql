-- uses: stg snap
WITH pieces AS (
  SELECT product_id, unnest(list_filter(list_transform(string_split(brands, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '')) AS spelling
  FROM snap
)
SELECT lower(spelling) AS brand_key, count(DISTINCT product_id) AS n_products, list_sort(list_distinct(list(spelling))) AS spellings
FROM pieces GROUP BY lower(spelling)
