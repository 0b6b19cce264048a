-- uses: stg snap
WITH RECURSIVE pieces AS (
  SELECT product_id,
         list_filter(list_transform(string_split(categories, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '') AS ps
  FROM snap
),
flat AS (SELECT product_id, unnest(ps) AS node FROM pieces),
counts AS (SELECT node, count(DISTINCT product_id) AS n_products FROM flat GROUP BY node),
edges AS (
  SELECT DISTINCT ps[i] AS parent, ps[i + 1] AS child
  FROM (SELECT ps, unnest(generate_series(1, len(ps) - 1)) AS i FROM pieces WHERE len(ps) > 1)
  WHERE ps[i] <> ps[i + 1]
),
nodes AS (
  SELECT c.node, CAST((SELECT count(*) FROM edges e WHERE e.child = c.node) AS BIGINT) AS n_parents, c.n_products FROM counts c
),
reach(node, depth) AS (
  SELECT node, 0 FROM nodes WHERE n_parents = 0
  UNION
  SELECT e.child, r.depth + 1 FROM reach r JOIN edges e ON e.parent = r.node
  WHERE r.depth < (SELECT count(*) FROM nodes)
)
SELECT n.node AS category, n.n_parents, CAST((SELECT min(depth) FROM reach r WHERE r.node = n.node) AS INTEGER) AS depth, n.n_products
FROM nodes n
