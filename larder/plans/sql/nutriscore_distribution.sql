-- uses: stg snap
SELECT nutriscore_grade, count(*) AS n_products, count(*) / (SELECT count(*) FROM snap) AS share
FROM snap GROUP BY nutriscore_grade
