-- uses: pages feedrows stg snap dimcur
SELECT * FROM dimcur
