-- Engaged sessions and pages per category of the content report.
WITH content AS (
WITH ev AS (
  SELECT event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS loc
  FROM web_events
  WHERE shard BETWEEN '20201101' AND '20210131'
    AND event_name IN ('page_view', 'scroll', 'begin_checkout', 'user_engagement')
), pe AS (
  SELECT event_name, sid, ms,
         CASE WHEN suffix(split_part(loc, '?', 1), '/') THEN split_part(loc, '?', 1)[1:-2] ELSE split_part(loc, '?', 1) END AS page_path
  FROM ev
), ps AS (
  SELECT page_path, sid,
         count(*) FILTER (WHERE event_name = 'page_view') AS views,
         sum(ms) AS ms_sum,
         max(CASE WHEN event_name = 'scroll' THEN 1 ELSE 0 END) AS scrolled,
         max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS downloaded
  FROM pe WHERE page_path IS NOT NULL AND sid IS NOT NULL GROUP BY page_path, sid
), pg AS (
  SELECT page_path, sum(views) AS page_views, count(*) AS unique_sessions,
         count(*) FILTER (WHERE ms_sum > 10000) AS engaged,
         sum(ms_sum) AS ms_total, count(ms_sum) AS ms_n,
         count(*) FILTER (WHERE scrolled = 1) AS scrolled,
         count(*) FILTER (WHERE downloaded = 1) AS downloads
  FROM ps GROUP BY page_path
)
SELECT page_path,
       CASE WHEN contains(page_path, '/journal/') THEN 'Clinical Journal'
            WHEN contains(page_path, '/cme/') THEN 'CME Module'
            WHEN contains(page_path, '/symposium/') THEN 'Symposium'
            WHEN contains(page_path, '/news/') THEN 'News & Trials'
            WHEN contains(page_path, '/guide/') THEN 'Prescribing Guide'
            WHEN contains(page_path, '/product/') THEN 'Product'
            ELSE 'Other' END AS content_category,
       page_views::BIGINT AS page_views,
       unique_sessions::BIGINT AS unique_sessions,
       engaged::BIGINT AS engaged_sessions,
       (((20000 * engaged + unique_sessions) // (2 * unique_sessions)) / 100.0)::DOUBLE AS page_engagement_rate_pct,
       CASE WHEN ms_n > 0 THEN ((20 * ms_total + 1000 * ms_n) // (2000 * ms_n)) / 10.0 END::DOUBLE AS avg_time_on_page_sec,
       (((20000 * scrolled + unique_sessions) // (2 * unique_sessions)) / 100.0)::DOUBLE AS scroll_depth_75_rate_pct,
       downloads::BIGINT AS pdf_downloads
FROM pg WHERE unique_sessions >= 10
ORDER BY engaged_sessions DESC, page_path ASC
LIMIT 50
)
SELECT content_category, sum(engaged_sessions)::BIGINT AS engaged_sessions, count(*) AS pages FROM content GROUP BY 1
