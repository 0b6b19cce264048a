SELECT nutriscore_grade AS value,
       CASE WHEN lower(regexp_replace(nutriscore_grade, '^\s+|\s+$', '', 'g')) IN ('a', 'b', 'c', 'd', 'e', 'unknown', 'not-applicable')
            THEN lower(regexp_replace(nutriscore_grade, '^\s+|\s+$', '', 'g')) END AS repaired,
       count(*) AS n_records
FROM raw_products
WHERE nutriscore_grade IS NOT NULL AND nutriscore_grade NOT IN ('a', 'b', 'c', 'd', 'e', 'unknown', 'not-applicable')
GROUP BY nutriscore_grade
