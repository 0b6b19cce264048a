WITH s AS (SELECT *, CAST(ingested_at AS TIMESTAMPTZ) AS ts FROM raw_products),
cur AS (SELECT max(last_modified_t) AS c FROM s WHERE ts < TIMESTAMPTZ '2026-02-01 00:00:00+00')
SELECT id, product_name, brands, categories, quantity, nutriscore_grade, ecoscore_grade, countries_tags,
       stores, created_t, last_modified_t, ingested_at
FROM s, cur
WHERE ts >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND last_modified_t IS NOT NULL
  AND (cur.c IS NULL OR last_modified_t > cur.c)
