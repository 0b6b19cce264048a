attempts AS (
  SELECT DISTINCT * FROM fetch_attempts
)
