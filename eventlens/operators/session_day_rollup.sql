-- Session-day partials: per (date, session id, user) over shards in the report range.
WITH ev AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
)
SELECT date, sid AS session_id, user_pseudo_id, sum(ms)::BIGINT AS session_eng_ms,
       count(*) FILTER (WHERE event_name = 'purchase') AS cme_completions,
       count(*) FILTER (WHERE event_name = 'add_to_cart') AS cme_starts,
       count(*) FILTER (WHERE event_name = 'begin_checkout') AS pdf_downloads
FROM ev WHERE sid IS NOT NULL GROUP BY date, sid, user_pseudo_id
