SELECT * FROM (
  SELECT id, created_t, last_modified_t, ingested_at,
         list_sort(list_filter([
           CASE WHEN created_t IS NULL THEN 'created_missing' END,
           CASE WHEN created_t <= 0 THEN 'created_not_positive' END,
           CASE WHEN last_modified_t IS NULL THEN 'modified_missing' END,
           CASE WHEN last_modified_t < created_t THEN 'modified_before_created' END,
           CASE WHEN last_modified_t * 1000000 > epoch_us(CAST(ingested_at AS TIMESTAMPTZ)) THEN 'modified_after_ingest' END
         ], lambda x: x IS NOT NULL)) AS issues
  FROM raw_products)
WHERE len(issues) > 0
