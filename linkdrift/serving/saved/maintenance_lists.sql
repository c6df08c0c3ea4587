-- Articles that no other page links to, that link to no other page, or that are in no category.
-- Each edge or membership clears a page of one problem, so links are resolved only once.
WITH cleared AS (
  SELECT stack(2, t.page_id, 'lonely', s.page_id, 'dead_end') AS (page_id, problem)
  FROM pagelinks l
  JOIN page t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
  JOIN page s ON s.page_id = l.pl_from
  WHERE s.page_id <> t.page_id
  UNION
  SELECT cl_from, 'uncategorized' FROM categorylinks
),
suspected AS (
  SELECT page_id, explode(array('lonely', 'dead_end', 'uncategorized')) AS problem, page_title
  FROM page
  WHERE page_namespace = 0
)
SELECT page_id, problem, page_title
FROM suspected s
WHERE NOT EXISTS (SELECT 1 FROM cleared c WHERE c.page_id = s.page_id AND c.problem = s.problem)
