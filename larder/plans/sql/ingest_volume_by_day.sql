-- uses: stamped
SELECT day, count(DISTINCT ingested_ts) AS n_batches, count(*) AS n_rows, count(DISTINCT id) AS n_products,
       count(*) FILTER (WHERE id IS NULL) AS n_null_id
FROM stamped GROUP BY day
