-- uses: lakerows
SELECT id, product_name, brands, categories, quantity, nutriscore_grade, ecoscore_grade, countries_tags,
       stores, created_t, last_modified_t, ingested_at, count(*) AS n_copies
FROM lakerows
WHERE (d, ts) NOT IN (SELECT (d, max(ts)) FROM lakerows GROUP BY d)
GROUP BY ALL
