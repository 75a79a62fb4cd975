-- Page catalog after all shards, as one pass over every page view.
WITH ev AS (
  SELECT event_timestamp AS ts,
         regexp_replace(split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '?', 1), '/$', '') AS page_path,
         list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS title
  FROM web_events WHERE event_name = 'page_view'
)
SELECT page_path, make_timestamp(min(ts)) AS first_seen, make_timestamp(max(ts)) AS last_seen, count(*) AS views,
       (max({'ts': ts, 'title': title}) FILTER (WHERE title IS NOT NULL)).title AS title
FROM ev WHERE page_path IS NOT NULL GROUP BY page_path
