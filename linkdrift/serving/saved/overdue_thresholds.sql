-- How many pages of each namespace are at least a day, a week, a month, a year or five years behind.
-- Pages are first counted per whole day, so only those counts meet the limits.
WITH days AS (
  SELECT page_namespace, ifnull(page_behind DIV 86400, 0) AS behind_days, count(*) AS day_pages
  FROM page
  LEFT JOIN pageoutdatedness USING (page_id)
  GROUP BY ALL
)
SELECT
  page_namespace,
  limit_days,
  sum(if(behind_days >= limit_days, day_pages, 0)) AS pages,
  sum(if(behind_days >= limit_days, day_pages, 0)) / sum(day_pages) AS share
FROM days
LATERAL VIEW explode(array(1, 7, 30, 365, 1825)) AS limit_days
GROUP BY page_namespace, limit_days
