-- The wider engaged rule per (user, session id).
WITH ev AS (
  SELECT user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), g AS (
  SELECT user_pseudo_id, sid, sum(ms)::BIGINT AS total_eng_ms,
         count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
         count(*) FILTER (WHERE event_name = 'purchase') AS completions
  FROM ev WHERE sid IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id, sid
)
SELECT user_pseudo_id, sid AS session_id, total_eng_ms, page_views, completions,
       (CASE WHEN coalesce(total_eng_ms > 10000, false) OR page_views >= 2 OR completions >= 1 THEN 1 ELSE 0 END)::INTEGER AS engaged
FROM g
