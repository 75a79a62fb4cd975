-- External referring hosts of page views.
WITH ev AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS ref,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS loc
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND event_name = 'page_view'
), h AS (
  SELECT user_pseudo_id, sid,
         CASE WHEN contains(ref, '://') THEN lower(regexp_extract(substr(ref, strpos(ref, '://') + 3), '^[^/?#]*')) END AS rh,
         CASE WHEN contains(loc, '://') THEN lower(regexp_extract(substr(loc, strpos(loc, '://') + 3), '^[^/?#]*')) END AS lh
  FROM ev
)
SELECT rh AS referrer_host, count(*) AS page_views,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN (user_pseudo_id, sid) END) AS sessions,
       count(DISTINCT user_pseudo_id) AS users
FROM h WHERE rh IS NOT NULL AND rh IS DISTINCT FROM lh GROUP BY rh
