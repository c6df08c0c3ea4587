-- Histories, lists and titles with a percent sign or a year, among top-level pages touched in 2023.
SELECT page_id, page_namespace, page_title, page_touched
FROM page
WHERE page_namespace IN (0, 4, 14)
  AND page_touched BETWEEN TIMESTAMP_NTZ '2023-01-01 00:00:00' AND TIMESTAMP_NTZ '2023-12-31 23:59:59'
  AND page_title NOT LIKE '%/%'
  AND (
    startswith(page_title, 'History_of_')
    OR startswith(page_title, 'List_of_')
    OR contains(page_title, '%')
    OR page_title REGEXP '[0-9]{4}'
  )
