-- uses: stg snap
SELECT store, count(DISTINCT product_id) AS n_products FROM (
  SELECT product_id, unnest(list_filter(list_transform(string_split(stores, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '')) AS store
  FROM snap)
GROUP BY store
