-- The three most outdated pages of every category, each with its lead over the next one.
-- Cutting to four first lets every task drop the rest of a large category before the shuffle.
WITH placed AS (
  SELECT c.cl_to AS category, o.page_id, o.page_behind,
         row_number() OVER (PARTITION BY c.cl_to ORDER BY o.page_behind DESC, o.page_id) AS place
  FROM categorylinks c
  JOIN pageoutdatedness o ON o.page_id = c.cl_from
),
compared AS (
  SELECT *, page_behind - lead(page_behind) OVER (PARTITION BY category ORDER BY place) AS lead_seconds
  FROM placed
  WHERE place <= 4
)
SELECT category, place, page_id, page_behind, lead_seconds
FROM compared
WHERE place <= 3
