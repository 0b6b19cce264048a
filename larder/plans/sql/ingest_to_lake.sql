-- uses: pages batch
SELECT b.*, strftime(c.d, '%Y') AS year, strftime(c.d, '%m') AS month, strftime(c.d, '%d') AS day
FROM batch b, chosen c
