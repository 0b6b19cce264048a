-- uses: stg history
SELECT product_id, to_version, from_grade, to_grade, changed_at FROM (
  SELECT product_id, version AS to_version,
         lag(nutriscore_grade) OVER (PARTITION BY product_id ORDER BY version) AS from_grade,
         nutriscore_grade AS to_grade, valid_from AS changed_at,
         lag(version) OVER (PARTITION BY product_id ORDER BY version) AS prev_version
  FROM history)
WHERE prev_version IS NOT NULL AND from_grade IS DISTINCT FROM to_grade
