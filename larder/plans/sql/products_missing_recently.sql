-- uses: stamped
WITH t AS (SELECT max(ingested_ts) AS t FROM stamped),
last AS (SELECT id AS product_id, max(ingested_ts) AS last_seen_at FROM stamped WHERE id IS NOT NULL GROUP BY id)
SELECT product_id, last_seen_at,
       CAST(floor((epoch_us(t.t) - epoch_us(last_seen_at)) / 86400000000.0) AS BIGINT) AS days_missing
FROM last, t
WHERE epoch_us(t.t) - epoch_us(last_seen_at) > CAST(30 AS BIGINT) * 86400000000
