-- uses: stg snap dimcur
SELECT primary_category, count(*) AS n_products FROM dimcur GROUP BY primary_category
