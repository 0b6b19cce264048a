-- uses: stamped
SELECT id, count(*) AS n_rows, count(DISTINCT ingested_ts) AS n_batches, count(DISTINCT last_modified_t) AS n_modified,
       min(ingested_ts) AS first_ingested_at, max(ingested_ts) AS last_ingested_at
FROM stamped WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
