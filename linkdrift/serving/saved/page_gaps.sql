-- Every page with its gap, which is null unless the page is outdated.
SELECT p.page_id, o.page_behind
FROM pageoutdatedness o
RIGHT JOIN page p ON p.page_id = o.page_id
