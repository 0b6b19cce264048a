-- uses: stg
SELECT * FROM stg
