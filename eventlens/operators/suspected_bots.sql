-- Cookies with at least 100 page views and under 1000 ms of engagement per page view.
WITH ev AS (
  SELECT user_pseudo_id, event_name, event_date,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND user_pseudo_id IS NOT NULL
), c AS (
  SELECT user_pseudo_id, count(*) AS events, count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
         coalesce(sum(ms), 0)::BIGINT AS total_eng_ms, count(DISTINCT event_date) AS active_days
  FROM ev GROUP BY 1
)
SELECT *, CASE WHEN page_views > 0 THEN total_eng_ms / page_views END::DOUBLE AS eng_ms_per_view FROM c
WHERE page_views >= 100 AND total_eng_ms / page_views < 1000
