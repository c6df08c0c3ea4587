-- The titles that are not pure ASCII, as a client shows them that takes UTF-8 for Latin-1.
SELECT page_id, decode(encode(page_title, 'UTF-8'), 'ISO-8859-1') AS garbled_title
FROM page
WHERE octet_length(page_title) > length(page_title)
