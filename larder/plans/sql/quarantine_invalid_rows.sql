SELECT * FROM (
  SELECT *, list_sort(list_filter([CASE WHEN id IS NULL THEN 'null_id' END,
                                   CASE WHEN nutriscore_grade IS NOT NULL AND nutriscore_grade NOT IN
                                        ('a', 'b', 'c', 'd', 'e', 'unknown', 'not-applicable') THEN 'bad_grade' END],
                                  lambda x: x IS NOT NULL)) AS reasons
  FROM raw_products)
WHERE len(reasons) > 0
