-- Categories that have both a page and members, only members, or only a page.
-- One union answers what would otherwise take an INTERSECT and two EXCEPTs.
WITH mentions AS (
  SELECT page_title AS category, true AS is_page FROM page WHERE page_namespace = 14
  UNION ALL
  SELECT cl_to, false FROM categorylinks
)
SELECT category, CASE WHEN every(is_page) THEN 'unused' WHEN any(is_page) THEN 'in_use' ELSE 'wanted' END AS status
FROM mentions
GROUP BY category
