-- uses: stg
SELECT product_id, brands, ingested_at FROM stg WHERE product_name IS NULL
