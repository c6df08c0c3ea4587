-- The names that a link points to and that a page has.
-- Targets are made distinct first, so that a hub reaches the comparison as one row.
SELECT DISTINCT pl_namespace, pl_title FROM pagelinks
INTERSECT
SELECT page_namespace, page_title FROM page
