-- On which days pages were last touched, with moving and running totals.
-- The windows see one row per calendar day, however many pages there are.
WITH days AS (
  SELECT CAST(page_touched AS DATE) AS touched_date, count(*) AS pages FROM page GROUP BY 1
)
SELECT
  touched_date,
  date_sub(touched_date, weekday(touched_date)) AS week_start,
  pages,
  sum(pages) OVER (ORDER BY touched_date RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS pages_7d,
  sum(pages) OVER by_date AS pages_to_date,
  datediff(touched_date, lag(touched_date) OVER by_date) AS days_since_previous
FROM days
WINDOW by_date AS (ORDER BY touched_date)
