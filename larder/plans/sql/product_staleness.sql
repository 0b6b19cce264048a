-- uses: stg snap
SELECT product_id, last_modified_at, ingested_at,
       CAST(floor((epoch_us(ingested_at) - epoch_us(last_modified_at)) / 86400000000.0) AS BIGINT) AS days_stale
FROM snap
