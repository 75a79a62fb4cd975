-- Page views, sessions and users by the utm tags of the viewed URL's query string.
WITH ev AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS loc
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND event_name = 'page_view'
), q AS (
  SELECT user_pseudo_id, sid,
         CASE WHEN contains(loc, '?') THEN split_part(substr(loc, strpos(loc, '?') + 1), '#', 1) END AS query
  FROM ev
), items AS (
  SELECT user_pseudo_id, sid, string_split(query, '&') AS it FROM q
), t AS (
  SELECT user_pseudo_id, sid,
         substr(list_filter(it, lambda x: starts_with(x, 'utm_source='))[1], 12) AS utm_source,
         substr(list_filter(it, lambda x: starts_with(x, 'utm_medium='))[1], 12) AS utm_medium,
         substr(list_filter(it, lambda x: starts_with(x, 'utm_campaign='))[1], 14) AS utm_campaign
  FROM items
)
SELECT utm_source, utm_medium, utm_campaign, count(*) AS page_views,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN (user_pseudo_id, sid) END) AS sessions,
       count(DISTINCT user_pseudo_id) AS users
FROM t WHERE utm_source IS NOT NULL OR utm_medium IS NOT NULL OR utm_campaign IS NOT NULL
GROUP BY 1, 2, 3
