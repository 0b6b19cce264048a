hist_rows AS (
  SELECT product_id, last_modified_at, product_name, brands, categories, nutriscore_grade, ecoscore_grade, countries_sold,
         row_number() OVER (PARTITION BY product_id
                            ORDER BY last_modified_at, ingested_at, product_name NULLS FIRST, brands NULLS FIRST,
                                     categories NULLS FIRST, quantity NULLS FIRST, nutriscore_grade NULLS FIRST,
                                     ecoscore_grade NULLS FIRST, countries_sold NULLS FIRST, stores NULLS FIRST,
                                     creation_at NULLS FIRST) AS rn
  FROM stg WHERE last_modified_at IS NOT NULL
),
hist_flagged AS (
  SELECT *,
         lag({'n': product_name, 'b': brands, 'c': categories, 'g': nutriscore_grade, 'e': ecoscore_grade, 'k': countries_sold})
           OVER (PARTITION BY product_id ORDER BY rn) AS prev_t,
         {'n': product_name, 'b': brands, 'c': categories, 'g': nutriscore_grade, 'e': ecoscore_grade, 'k': countries_sold} AS cur_t
  FROM hist_rows
),
hist_starts AS (
  SELECT * FROM hist_flagged WHERE rn = 1 OR prev_t IS DISTINCT FROM cur_t
),
history AS (
  SELECT product_id,
         CAST(row_number() OVER (PARTITION BY product_id ORDER BY rn) AS INTEGER) AS version,
         product_name, brands, categories, nutriscore_grade, ecoscore_grade, countries_sold,
         last_modified_at AS valid_from,
         lead(last_modified_at) OVER (PARTITION BY product_id ORDER BY rn) AS valid_to
  FROM hist_starts
)
