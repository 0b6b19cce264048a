-- uses: stg snap
SELECT country, nutriscore_grade, count(*) AS n_products FROM (
  SELECT nutriscore_grade,
         unnest(list_distinct(list_transform(list_filter(countries_sold, lambda c: c IS NOT NULL),
                                             lambda c: regexp_replace(c, 'en:', '', 'g')))) AS country
  FROM snap WHERE nutriscore_grade IN ('a', 'b', 'c', 'd', 'e'))
GROUP BY country, nutriscore_grade
