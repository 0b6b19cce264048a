-- uses: stamped
WITH days AS (SELECT day, count(*) AS rows FROM stamped GROUP BY day),
u AS (SELECT day, count(*) AS f FROM (SELECT day, id FROM stamped WHERE id IS NOT NULL GROUP BY day, id HAVING count(*) > 1) GROUP BY day),
ni AS (SELECT day, count(*) AS f FROM stamped WHERE id IS NULL GROUP BY day),
nn AS (SELECT day, count(*) AS f FROM stamped WHERE id IS NOT NULL AND product_name IS NULL GROUP BY day),
ag AS (SELECT day, count(DISTINCT nutriscore_grade) AS f FROM stamped
       WHERE id IS NOT NULL AND nutriscore_grade IS NOT NULL
         AND nutriscore_grade NOT IN ('a', 'b', 'c', 'd', 'e', 'unknown', 'not-applicable') GROUP BY day)
SELECT d.day, c."check" AS "check", CAST(coalesce(CASE c."check" WHEN 'unique_product_id' THEN u.f WHEN 'not_null_product_id' THEN ni.f
                                           WHEN 'not_null_product_name' THEN nn.f ELSE ag.f END, 0) AS BIGINT) AS failures,
       CAST(d.rows AS BIGINT) AS rows
FROM days d
CROSS JOIN (VALUES ('unique_product_id'), ('not_null_product_id'), ('not_null_product_name'), ('accepted_nutriscore_grade')) c("check")
LEFT JOIN u ON u.day = d.day LEFT JOIN ni ON ni.day = d.day LEFT JOIN nn ON nn.day = d.day LEFT JOIN ag ON ag.day = d.day
