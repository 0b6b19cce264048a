-- uses: stg
WITH allowed AS (
  SELECT unnest(accepted_values) AS value FROM quality_rules
  WHERE model = 'stg_products' AND column_name = 'nutriscore_grade' AND rule = 'accepted_values'
)
SELECT nutriscore_grade AS value, count(*) AS n_records
FROM stg
WHERE nutriscore_grade IS NOT NULL AND nutriscore_grade NOT IN (SELECT value FROM allowed)
GROUP BY nutriscore_grade
