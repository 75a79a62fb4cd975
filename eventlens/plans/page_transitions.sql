-- Consecutive page views within (user, session id), after removing exact duplicate rows.
WITH d AS (
  SELECT DISTINCT * FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND event_name = 'page_view'
), ev AS (
  SELECT user_pseudo_id, event_timestamp,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         regexp_replace(split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '?', 1), '/$', '') AS page_path
  FROM d
), n AS (
  SELECT user_pseudo_id, sid, page_path AS from_page,
         lead(page_path) OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, page_path) AS to_page
  FROM ev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL AND page_path IS NOT NULL
)
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT (user_pseudo_id, sid)) AS sessions
FROM n WHERE to_page IS NOT NULL GROUP BY 1, 2
