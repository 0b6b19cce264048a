-- uses: stg
WITH dated AS (
  SELECT *, CAST(ingested_at AS DATE) AS day FROM stg
),
load_days AS (SELECT DISTINCT day FROM dated),
product_days AS (SELECT DISTINCT product_id, day FROM dated),
-- A product's state changes only on days with its own rows.
ranked AS (
  SELECT d.product_id, d.day, string_split(s.categories, ',')[1] AS primary_category, s.nutriscore_grade,
         row_number() OVER (
           PARTITION BY d.product_id, d.day
           ORDER BY s.last_modified_at DESC NULLS LAST, s.ingested_at DESC,
                    s.product_name ASC NULLS FIRST, s.brands ASC NULLS FIRST, s.categories ASC NULLS FIRST,
                    s.quantity ASC NULLS FIRST, s.nutriscore_grade ASC NULLS FIRST, s.ecoscore_grade ASC NULLS FIRST,
                    s.countries_sold ASC NULLS FIRST, s.stores ASC NULLS FIRST, s.creation_at ASC NULLS FIRST) AS rn
  FROM product_days d JOIN dated s ON s.product_id = d.product_id AND s.day <= d.day
),
states AS (
  SELECT product_id, day, primary_category, nutriscore_grade,
         lag(day) OVER w AS earlier, lag(primary_category) OVER w AS old_category, lag(nutriscore_grade) OVER w AS old_grade
  FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY product_id ORDER BY day)
),
changed AS (
  SELECT * FROM states
  WHERE earlier IS NULL OR old_category IS DISTINCT FROM primary_category OR old_grade IS DISTINCT FROM nutriscore_grade
),
moves AS (
  SELECT day, primary_category, nutriscore_grade, 1 AS gained, 0 AS lost FROM changed
  UNION ALL
  SELECT day, old_category, old_grade, 0, 1 FROM changed WHERE earlier IS NOT NULL
),
daily AS (
  SELECT day, primary_category, nutriscore_grade, CAST(sum(gained) AS BIGINT) AS gained, CAST(sum(lost) AS BIGINT) AS lost
  FROM moves GROUP BY ALL
)
SELECT *, CAST(sum(gained - lost) OVER (PARTITION BY primary_category, nutriscore_grade ORDER BY day) AS BIGINT) AS n_products
FROM daily
