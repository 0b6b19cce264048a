-- uses: stg snap
SELECT country, count(*) AS n_products FROM (
  SELECT unnest(list_distinct(list_transform(list_filter(countries_sold, lambda c: c IS NOT NULL),
                                             lambda c: regexp_replace(c, 'en:', '', 'g')))) AS country
  FROM snap)
GROUP BY country
