-- uses: pages
WITH members AS (
  SELECT k AS field, json_type(e, '$."' || k || '"') AS t
  FROM (SELECT e, unnest(json_keys(e)) AS k FROM elements WHERE json_type(e) = 'OBJECT')
)
SELECT field, count(*) AS n_records, count(*) FILTER (WHERE t = 'NULL') AS n_null,
       list_sort(list_distinct(list(CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
                                         WHEN t = 'VARCHAR' THEN 'string' WHEN t = 'NULL' THEN NULL
                                         ELSE lower(t) END))) AS json_types
FROM members GROUP BY field
