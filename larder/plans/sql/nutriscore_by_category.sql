-- uses: stg snap dimcur
SELECT primary_category, count(*) AS n_products,
       count(*) FILTER (WHERE nutriscore_grade IN ('a', 'b', 'c', 'd', 'e')) AS n_graded,
       count(*) FILTER (WHERE nutriscore_grade IN ('a', 'b')) AS n_ab,
       CASE WHEN count(*) FILTER (WHERE nutriscore_grade IN ('a', 'b', 'c', 'd', 'e')) > 0
            THEN count(*) FILTER (WHERE nutriscore_grade IN ('a', 'b')) / count(*) FILTER (WHERE nutriscore_grade IN ('a', 'b', 'c', 'd', 'e')) END AS share_ab
FROM dimcur WHERE primary_category IS NOT NULL GROUP BY primary_category
