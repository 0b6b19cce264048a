WITH RECURSIVE rows AS (
  SELECT id, regexp_replace(trim(lower(nfc_normalize(product_name))), '\s+', ' ', 'g') AS name_key,
         lower(trim(string_split(brands, ',')[1])) AS brand_key
  FROM raw_products WHERE id IS NOT NULL
),
nodes AS (SELECT DISTINCT id FROM rows),
links AS (
  SELECT DISTINCT id, name_key, brand_key FROM rows
  WHERE name_key IS NOT NULL AND name_key <> '' AND brand_key IS NOT NULL AND brand_key <> ''
),
edges AS (
  SELECT DISTINCT a.id AS src, b.id AS dst FROM links a JOIN links b
  ON a.name_key = b.name_key AND a.brand_key = b.brand_key
),
reach(node, comp) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.node
),
labels AS (SELECT node, min(comp) AS cluster_id FROM reach GROUP BY node)
SELECT node AS product_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
