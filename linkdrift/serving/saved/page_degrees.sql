-- Every page's outgoing, red and incoming links and its categories.
-- Each is counted before it meets the page, so the three never multiply.
WITH outgoing AS (
  SELECT l.pl_from, count(*) AS out_links, count_if(t.page_id IS NULL) AS red_out
  FROM pagelinks l
  LEFT JOIN page t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
  GROUP BY l.pl_from
),
incoming AS (
  SELECT pl_namespace, pl_title, count(*) AS in_links FROM pagelinks GROUP BY pl_namespace, pl_title
),
filed AS (
  SELECT cl_from, count(*) AS categories FROM categorylinks GROUP BY cl_from
)
SELECT
  p.page_id,
  coalesce(o.out_links, 0) AS out_links,
  coalesce(o.red_out, 0) AS red_out,
  coalesce(i.in_links, 0) AS in_links,
  coalesce(f.categories, 0) AS categories
FROM page p
LEFT JOIN incoming i ON i.pl_namespace = p.page_namespace AND i.pl_title = p.page_title
LEFT JOIN outgoing o ON o.pl_from = p.page_id
LEFT JOIN filed f ON f.cl_from = p.page_id
