-- How namespaces link to each other, with exact distinct counts.
-- Links are reduced to one row per source and one per target before these are counted.
WITH per_source AS (
  SELECT pl_from, pl_namespace, count(*) AS links FROM pagelinks GROUP BY pl_from, pl_namespace
),
source_side AS (
  SELECT s.page_namespace AS source_namespace, l.pl_namespace AS target_namespace,
         sum(l.links) AS links, count(*) AS sources
  FROM per_source l
  JOIN page s ON s.page_id = l.pl_from
  GROUP BY ALL
),
per_target AS (
  SELECT DISTINCT s.page_namespace AS source_namespace, l.pl_namespace AS target_namespace, l.pl_title
  FROM pagelinks l
  JOIN page s ON s.page_id = l.pl_from
),
target_side AS (
  SELECT l.source_namespace, l.target_namespace, count(*) AS targets, count_if(t.page_title IS NULL) AS red_targets
  FROM per_target l
  LEFT JOIN (SELECT DISTINCT page_namespace, page_title FROM page) t
    ON t.page_namespace = l.target_namespace AND t.page_title = l.pl_title
  GROUP BY ALL
)
SELECT source_namespace, target_namespace, links, sources, targets, red_targets
FROM source_side
NATURAL JOIN target_side
