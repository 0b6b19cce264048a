-- uses: stamped
WITH seen AS (SELECT DISTINCT id, day FROM stamped WHERE id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM stamped)
SELECT c.day, (SELECT count(DISTINCT id) FROM seen s WHERE s.day BETWEEN c.day - 6 AND c.day) AS active_products
FROM cal c
