-- uses: stamped
WITH b AS (SELECT day, ingested_ts, count(*) AS rows FROM stamped GROUP BY day, ingested_ts)
SELECT day, count(*) AS n_batches, CAST(sum(rows) AS BIGINT) AS table_rows, CAST(arg_max(rows, ingested_ts) AS BIGINT) AS lake_rows,
       CAST(sum(rows) - arg_max(rows, ingested_ts) AS BIGINT) AS surplus
FROM b GROUP BY day
