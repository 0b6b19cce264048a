-- uses: stamped
WITH days AS (SELECT DISTINCT day FROM stamped),
firsts AS (SELECT CAST(min(ingested_ts) AS DATE) AS day FROM stamped WHERE id IS NOT NULL GROUP BY id),
per_day AS (SELECT d.day, (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_products FROM days d)
SELECT day, CAST(new_products AS BIGINT) AS new_products,
       CAST(sum(new_products) OVER (ORDER BY day) AS BIGINT) AS cumulative_products
FROM per_day
