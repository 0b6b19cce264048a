-- uses: stg snap dimcur
SELECT * FROM dimcur
