-- Per session id alone, users merged, NULL id included.
WITH ev AS (
  SELECT event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
)
SELECT sid AS session_id, sum(ms)::BIGINT AS session_eng_ms,
       count(*) FILTER (WHERE event_name = 'purchase') AS cme_completions,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS cme_starts
FROM ev GROUP BY sid
