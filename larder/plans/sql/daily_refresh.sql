-- uses: pages batch
WITH rawall AS (
  SELECT id, product_name, nutriscore_grade FROM raw_products
  UNION ALL
  SELECT id, product_name, nutriscore_grade FROM batch
),
s AS (SELECT id AS product_id, product_name, nutriscore_grade FROM rawall WHERE id IS NOT NULL),
evaluated AS (
  SELECT r.model, r.column_name, r.rule, r.severity,
    CASE
      WHEN r.rule = 'unique' AND r.column_name = 'product_id' THEN
        (SELECT count(*) FROM (SELECT product_id FROM s GROUP BY product_id HAVING count(*) > 1))
      WHEN r.rule = 'not_null' AND r.column_name = 'product_id' THEN
        (SELECT count(*) FROM s WHERE product_id IS NULL)
      WHEN r.rule = 'not_null' AND r.column_name = 'product_name' THEN
        (SELECT count(*) FROM s WHERE product_name IS NULL)
      WHEN r.rule = 'accepted_values' AND r.column_name = 'nutriscore_grade' THEN
        (SELECT count(DISTINCT nutriscore_grade) FROM s
         WHERE nutriscore_grade IS NOT NULL AND NOT list_contains(r.accepted_values, nutriscore_grade))
    END AS failures
  FROM quality_rules r
)
SELECT model, column_name, rule, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM evaluated
