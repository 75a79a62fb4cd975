-- Per (page path, session id) over the content events.
WITH ev AS (
  SELECT event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms,
         regexp_replace(split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '?', 1), '/$', '') AS page_path
  FROM web_events
  WHERE shard BETWEEN '20201101' AND '20210131'
    AND event_name IN ('page_view', 'scroll', 'begin_checkout', 'user_engagement')
)
SELECT page_path, sid AS session_id,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       sum(ms)::BIGINT AS session_page_eng_ms,
       max(CASE WHEN event_name = 'scroll' THEN 1 ELSE 0 END)::INTEGER AS reached_scroll_depth,
       max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END)::INTEGER AS pdf_downloaded
FROM ev WHERE sid IS NOT NULL AND page_path IS NOT NULL GROUP BY page_path, sid
