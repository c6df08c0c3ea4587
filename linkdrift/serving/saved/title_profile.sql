-- Page titles broken into readable parts.
SELECT
  page_id,
  CASE
    WHEN page_namespace = 0 THEN 'article'
    WHEN page_namespace = 14 THEN 'category'
    WHEN page_namespace % 2 = 1 THEN 'talk'
    ELSE 'other'
  END AS kind,
  replace(page_title, '_', ' ') AS display_title,
  substring_index(page_title, '/', 1) AS base_title,
  nullif(regexp_extract(page_title, r'_\(([^()]++)\)\z', 1), '') AS qualifier,
  char_length(page_title) AS title_chars,
  octet_length(page_title) AS title_bytes
FROM page
