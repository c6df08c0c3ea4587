-- Each page's outgoing edges as one JSON document, and the first target read back from it.
WITH targets AS (
  SELECT l.pl_from AS page_id, sort_array(collect_list(t.page_id)) AS targets
  FROM pagelinks l
  JOIN page t ON t.page_namespace = l.pl_namespace AND t.page_title = l.pl_title
  GROUP BY l.pl_from
),
documents AS (
  SELECT page_id, to_json(named_struct('id', page_id, 'namespace', page_namespace, 'targets', targets)) AS doc
  FROM targets
  JOIN page USING (page_id)
)
SELECT page_id, doc, CAST(get_json_object(doc, '$.targets[0]') AS BIGINT) AS first_target
FROM documents
