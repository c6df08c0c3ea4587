-- The category tree four levels down from :root.
-- The levels are spelt out, because Spark passes all rows of a recursive query through one task. They share
-- one shuffle of the subcategory edges, and each is made distinct, so second parents and cycles add no paths.
WITH edges AS (
  SELECT DISTINCT c.cl_to AS parent, p.page_title AS category
  FROM categorylinks c
  JOIN page p ON p.page_id = c.cl_from AND p.page_namespace = 14
  WHERE c.cl_to IS NOT NULL AND p.page_title IS NOT NULL
),
level0 AS (SELECT explode(array(CAST(:root AS STRING))) AS category),
level1 AS (SELECT DISTINCT e.category FROM edges e JOIN level0 l ON e.parent = l.category),
level2 AS (SELECT DISTINCT e.category FROM edges e JOIN level1 l ON e.parent = l.category),
level3 AS (SELECT DISTINCT e.category FROM edges e JOIN level2 l ON e.parent = l.category),
level4 AS (SELECT DISTINCT e.category FROM edges e JOIN level3 l ON e.parent = l.category),
nearest AS (
  SELECT category, min(depth) AS depth
  FROM (
    SELECT category, 0 AS depth FROM level0
    UNION ALL SELECT category, 1 FROM level1
    UNION ALL SELECT category, 2 FROM level2
    UNION ALL SELECT category, 3 FROM level3
    UNION ALL SELECT category, 4 FROM level4
  )
  GROUP BY category
),
sizes AS (
  SELECT cl_to AS category, count(*) AS members FROM categorylinks GROUP BY cl_to
)
SELECT category, depth, coalesce(members, 0) AS members
FROM nearest
LEFT JOIN sizes USING (category)
