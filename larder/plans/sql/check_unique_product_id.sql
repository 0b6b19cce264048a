-- uses: stg
SELECT product_id, count(*) AS n_records FROM stg GROUP BY product_id HAVING count(*) > 1
