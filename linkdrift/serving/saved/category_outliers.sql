-- Pages more than twice as outdated as the mean of their category, compared in exact arithmetic.
-- Rebalancing gives the totals a shuffle of their own, without which a large category could not be split.
WITH outdated AS (
  SELECT c.cl_to AS category, o.page_id, o.page_behind
  FROM categorylinks c
  JOIN pageoutdatedness o ON o.page_id = c.cl_from
),
totals AS (
  SELECT /*+ REBALANCE */ category, sum(CAST(page_behind AS DECIMAL(18, 0))) AS seconds, count(*) AS members
  FROM outdated
  GROUP BY category
)
SELECT category, page_id, page_behind, CAST(seconds AS DOUBLE) / members AS category_mean
FROM outdated
JOIN totals USING (category)
WHERE CAST(page_behind AS DECIMAL(18, 0)) * members > 2 * seconds
