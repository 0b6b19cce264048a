-- uses: stg snap dimcur
SELECT primary_country, count(*) AS n_products, count(*) / (SELECT count(*) FROM dimcur) AS share
FROM dimcur GROUP BY primary_country
