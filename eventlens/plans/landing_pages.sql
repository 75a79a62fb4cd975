-- Sessions entering on each page, engaged sessions, bounce rate and mean page views.
WITH ss AS (
WITH ev AS (
  SELECT user_pseudo_id, event_name, event_timestamp,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms,
         regexp_replace(split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '?', 1), '/$', '') AS page_path
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), s AS (
  SELECT user_pseudo_id, sid, min(event_timestamp) AS t0, max(event_timestamp) AS t1, count(*) AS events,
         count(*) FILTER (WHERE event_name = 'page_view') AS page_views, sum(ms)::BIGINT AS total_eng_ms,
         bool_or(event_name = 'purchase') AS converted
  FROM ev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
), pv AS (
  SELECT user_pseudo_id, sid, page_path,
         row_number() OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, page_path) AS first_rank,
         row_number() OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp DESC, page_path) AS last_rank
  FROM ev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL AND event_name = 'page_view' AND page_path IS NOT NULL
)
SELECT s.user_pseudo_id, s.sid AS session_id, make_timestamp(t0) AS session_start, make_timestamp(t1) AS session_end,
       ((t1 - t0) / 1000000.0)::DOUBLE AS duration_sec, events, page_views, total_eng_ms,
       coalesce(total_eng_ms > 10000, false) AS engaged, coalesce(converted, false) AS converted,
       f.page_path AS landing_page, l.page_path AS exit_page
FROM s
LEFT JOIN pv f ON f.user_pseudo_id = s.user_pseudo_id AND f.sid = s.sid AND f.first_rank = 1
LEFT JOIN pv l ON l.user_pseudo_id = s.user_pseudo_id AND l.sid = s.sid AND l.last_rank = 1
)
SELECT landing_page, count(*) AS sessions, count(*) FILTER (WHERE engaged) AS engaged_sessions,
       ((20000 * (count(*) - count(*) FILTER (WHERE engaged)) + count(*)) // (2 * count(*)) / 100.0)::DOUBLE AS bounce_rate_pct,
       avg(page_views)::DOUBLE AS avg_page_views
FROM ss WHERE landing_page IS NOT NULL GROUP BY landing_page
