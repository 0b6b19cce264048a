WITH v AS (
  SELECT product_id, verified_at, arg_max(grade, verification_id) AS grade
  FROM verified_grades GROUP BY product_id, verified_at
)
SELECT r.id AS product_id, timezone('UTC', r.t) AS ingested_at, r.nutriscore_grade,
       v.grade AS verified_grade, timezone('UTC', v.verified_at) AS verified_at
FROM (SELECT id, nutriscore_grade, CAST(ingested_at AS TIMESTAMPTZ) AS t FROM raw_products) r
ASOF LEFT JOIN v ON r.id = v.product_id AND r.t >= v.verified_at
