-- One screen of the most outdated pages: :rows rows after the first :skipped.
-- Only that screen is numbered and given its titles.
WITH screen AS (
  SELECT page_id, page_behind
  FROM pageoutdatedness
  ORDER BY page_behind DESC, page_id
  LIMIT :rows OFFSET :skipped
),
numbered AS (
  SELECT *, CAST(:skipped AS BIGINT) + row_number() OVER (ORDER BY page_behind DESC, page_id) AS place
  FROM screen
)
SELECT
  place, page_id, page_namespace, page_title, page_behind,
  page_behind DIV 86400 AS behind_days,
  page_behind % 86400 AS rest_seconds
FROM numbered
JOIN page USING (page_id)
