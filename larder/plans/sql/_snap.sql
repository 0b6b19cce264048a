snap_ranked AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY product_id
           ORDER BY last_modified_at DESC NULLS LAST, ingested_at DESC,
                    product_name ASC NULLS FIRST, brands ASC NULLS FIRST, categories ASC NULLS FIRST,
                    quantity ASC NULLS FIRST, nutriscore_grade ASC NULLS FIRST, ecoscore_grade ASC NULLS FIRST,
                    countries_sold ASC NULLS FIRST, stores ASC NULLS FIRST, creation_at ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY product_id) AS n_rows
  FROM stg
),
snap AS (
  SELECT * EXCLUDE (rn) FROM snap_ranked WHERE rn = 1
)
