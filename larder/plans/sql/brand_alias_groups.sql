WITH rows AS (
  SELECT row_number() OVER () AS rid,
         list_filter(list_transform(string_split(brands, ','), lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '') AS pieces
  FROM raw_products
),
entries AS (
  SELECT rid, spelling, regexp_replace(lower(spelling), '[^\p{L}\p{N}]', '', 'g') AS alias_key
  FROM (SELECT rid, unnest(pieces) AS spelling FROM rows)
)
SELECT alias_key, list_sort(list_distinct(list(spelling))) AS spellings, count(DISTINCT rid) AS n_rows
FROM entries WHERE alias_key <> ''
GROUP BY alias_key HAVING count(DISTINCT spelling) >= 2
