-- Distinct page paths labelled by the lowest-priority matching LIKE rule.
WITH p AS (
  SELECT DISTINCT regexp_replace(split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '?', 1), '/$', '') AS page_path
  FROM web_events
), m AS (
  SELECT p.page_path, t.priority, t.content_category,
         row_number() OVER (PARTITION BY p.page_path ORDER BY t.priority) AS rn
  FROM p JOIN content_taxonomy t ON p.page_path LIKE t.pattern
)
SELECT p.page_path, coalesce(m.content_category, 'Other') AS content_category, m.priority::INTEGER AS matched_priority
FROM p LEFT JOIN m ON p.page_path = m.page_path AND m.rn = 1
WHERE p.page_path IS NOT NULL
