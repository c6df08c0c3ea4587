-- Outdatedness by namespace and year of last change, with subtotals and a grand total.
SELECT
  2 - grouping(page_namespace) - grouping(touched_year) AS group_level,
  page_namespace,
  touched_year,
  count(*) AS pages,
  count(page_behind) AS outdated,
  avg(page_behind) AS mean_behind,
  stddev_pop(page_behind) AS stddev_behind
FROM (
  SELECT page_namespace, year(page_touched) AS touched_year, page_behind
  FROM page
  LEFT JOIN pageoutdatedness USING (page_id)
)
GROUP BY page_namespace, touched_year WITH ROLLUP
