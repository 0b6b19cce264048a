stamped AS (
  SELECT *,
         timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS ingested_ts,
         CAST(timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS DATE) AS day
  FROM raw_products
)
