-- The five pages with most sessions in each content category (before the report's cut).
WITH ev AS (
  SELECT event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms,
         regexp_replace(split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '?', 1), '/$', '') AS page_path
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
    AND event_name IN ('page_view', 'scroll', 'begin_checkout', 'user_engagement')
), ps AS (
  SELECT page_path, sid, sum(ms) AS ms_sum FROM ev WHERE page_path IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
), pg AS (
  SELECT page_path, count(*) AS unique_sessions, count(*) FILTER (WHERE ms_sum > 10000) AS engaged_sessions,
         CASE WHEN contains(page_path, '/journal/') THEN 'Clinical Journal'
              WHEN contains(page_path, '/cme/') THEN 'CME Module'
              WHEN contains(page_path, '/symposium/') THEN 'Symposium'
              WHEN contains(page_path, '/news/') THEN 'News & Trials'
              WHEN contains(page_path, '/guide/') THEN 'Prescribing Guide'
              WHEN contains(page_path, '/product/') THEN 'Product'
              ELSE 'Other' END AS content_category
  FROM ps GROUP BY page_path
), r AS (
  SELECT content_category, row_number() OVER (PARTITION BY content_category ORDER BY unique_sessions DESC, page_path)::INTEGER AS rank,
         page_path, unique_sessions, engaged_sessions FROM pg
)
SELECT * FROM r WHERE rank <= 5
