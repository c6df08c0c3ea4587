-- Each page's categories in one field, in byte order.
SELECT
  cl_from AS page_id,
  listagg(cl_to, '|') WITHIN GROUP (ORDER BY cl_to) AS category_list,
  count(*) AS category_count
FROM categorylinks
WHERE cl_from IN (SELECT page_id FROM page)
GROUP BY cl_from
