-- uses: stg snap
SELECT CAST(date_trunc('month', creation_at) AS DATE) AS month, count(*) AS n_products
FROM snap WHERE creation_at IS NOT NULL GROUP BY 1
