-- Per (user, session id) engagement over all days of the report range.
WITH ev AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
)
SELECT user_pseudo_id, sid AS session_id, sum(ms)::BIGINT AS total_eng_ms, count(*) AS events
FROM ev WHERE sid IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id, sid
