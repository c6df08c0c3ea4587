-- For each ranked category, how many pages of the whole wiki are at least as outdated as its leader.
-- The rankings have a fixed number of rows, so this is one pass over the outdated pages.
SELECT c.category, count(*) AS pages
FROM categoryoutdated c
JOIN pageoutdatedness o ON o.page_behind >= c.page_outdatedness
GROUP BY c.category
