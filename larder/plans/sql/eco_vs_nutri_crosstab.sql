-- uses: stg snap
SELECT nutriscore_grade, ecoscore_grade, count(*) AS n_products FROM snap GROUP BY nutriscore_grade, ecoscore_grade
