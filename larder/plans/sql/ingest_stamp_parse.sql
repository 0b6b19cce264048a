SELECT ingested_at,
       timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS ingested_ts,
       CAST(timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)) AS DATE) AS utc_date,
       strftime(timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)), '%Y') AS year,
       strftime(timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)), '%m') AS month,
       strftime(timezone('UTC', CAST(ingested_at AS TIMESTAMPTZ)), '%d') AS day,
       count(*) AS n_rows
FROM raw_products GROUP BY ingested_at
