-- uses: pages
WITH recs AS (
  SELECT run_id, page_id, record_index, json_keys(e) AS keys FROM elements WHERE json_type(e) = 'OBJECT'
),
n AS (SELECT run_id, count(*) AS n_records FROM recs GROUP BY run_id),
kc AS (SELECT run_id, k, count(*) AS c FROM (SELECT run_id, unnest(keys) AS k FROM recs) GROUP BY run_id, k),
req AS (SELECT run_id, unnest(list_distinct(string_split(fields, ','))) AS k FROM ingest_runs),
reqc AS (SELECT req.run_id, req.k, coalesce(kc.c, 0) AS c FROM req LEFT JOIN kc ON kc.run_id = req.run_id AND kc.k = req.k)
SELECT n.run_id, n.n_records,
       coalesce((SELECT list_sort(list(k)) FROM reqc WHERE reqc.run_id = n.run_id AND c = 0), []) AS missing_fields,
       coalesce((SELECT list_sort(list(k)) FROM reqc WHERE reqc.run_id = n.run_id AND c > 0 AND c < n.n_records), []) AS partial_fields,
       coalesce((SELECT list_sort(list(k)) FROM kc WHERE kc.run_id = n.run_id
                 AND k NOT IN (SELECT k FROM req WHERE req.run_id = n.run_id)), []) AS extra_fields
FROM n JOIN ingest_runs r ON r.run_id = n.run_id
