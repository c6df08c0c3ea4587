-- The names that a link points to but that no page has.
-- Targets are made distinct first, so that a hub reaches the comparison as one row.
SELECT DISTINCT pl_namespace, pl_title FROM pagelinks
EXCEPT
SELECT page_namespace, page_title FROM page
