-- uses: pages batch
SELECT * FROM batch
