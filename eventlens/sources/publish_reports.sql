-- Rows written for each published report view over the default range.
SELECT 'v_sessions_daily' AS report, (SELECT count(*) FROM (
WITH ev AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), g AS (
  SELECT date, sid, user_pseudo_id, SUM(ms) AS ms_sum,
         count(*) FILTER (WHERE event_name = 'purchase') AS completions,
         count(*) FILTER (WHERE event_name = 'add_to_cart') AS starts,
         count(*) FILTER (WHERE event_name = 'begin_checkout') AS downloads
  FROM ev WHERE sid IS NOT NULL GROUP BY date, sid, user_pseudo_id
), d AS (
  SELECT date, count(DISTINCT sid) AS sessions,
         count(DISTINCT CASE WHEN ms_sum > 10000 THEN sid END) AS engaged,
         sum(ms_sum) AS ms_total, count(ms_sum) AS ms_n,
         sum(downloads) AS downloads, sum(completions) AS completions, sum(starts) AS starts
  FROM g GROUP BY date
)
SELECT date,
       sessions::BIGINT AS sessions,
       engaged::BIGINT AS engaged_sessions,
       CASE WHEN sessions > 0 THEN ((20000 * engaged + sessions) // (2 * sessions)) / 100.0 END::DOUBLE AS engagement_rate_pct,
       CASE WHEN ms_n > 0 THEN ((20 * ms_total + 1000 * ms_n) // (2000 * ms_n)) / 10.0 END::DOUBLE AS avg_engagement_seconds,
       downloads::BIGINT AS pdf_downloads,
       completions::BIGINT AS cme_completions,
       starts::BIGINT AS cme_starts,
       CASE WHEN starts > 0 THEN ((20000 * completions + starts) // (2 * starts)) / 100.0 END::DOUBLE AS cme_completion_rate_pct
FROM d
))::BIGINT AS rows
UNION ALL
SELECT 'v_content_performance' AS report, (SELECT count(*) FROM (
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
))::BIGINT AS rows
UNION ALL
SELECT 'v_event_funnel' AS report, (SELECT count(*) FROM (
WITH ev AS (
  SELECT user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events
  WHERE shard BETWEEN '20201101' AND '20210131'
    AND event_name IN ('page_view', 'add_to_cart', 'purchase')
    AND event_params IS NOT NULL AND len(event_params) > 0
), grp AS (
  SELECT user_pseudo_id, sid,
         max(event_name = 'page_view') AS s1, max(event_name = 'add_to_cart') AS s2, max(event_name = 'purchase') AS s3
  FROM ev GROUP BY user_pseudo_id, sid
), st AS (
  SELECT 1 AS stage_order, 'Stage 1: Content view' AS funnel_stage,
         count(DISTINCT user_pseudo_id) FILTER (WHERE s1) AS users, count(DISTINCT sid) FILTER (WHERE s1) AS sessions FROM grp
  UNION ALL
  SELECT 2, 'Stage 2: CME module start',
         count(DISTINCT user_pseudo_id) FILTER (WHERE s2), count(DISTINCT sid) FILTER (WHERE s2) FROM grp
  UNION ALL
  SELECT 3, 'Stage 3: CME module complete',
         count(DISTINCT user_pseudo_id) FILTER (WHERE s3), count(DISTINCT sid) FILTER (WHERE s3) FROM grp
), r AS (
  SELECT *, lag(sessions) OVER (ORDER BY stage_order) AS prev,
         first_value(sessions) OVER (ORDER BY stage_order) AS first FROM st
)
SELECT stage_order::INTEGER AS stage_order, funnel_stage, coalesce(users, 0)::BIGINT AS users, coalesce(sessions, 0)::BIGINT AS sessions,
       CASE WHEN prev > 0 THEN
         (CASE WHEN prev >= sessions THEN 1 ELSE -1 END) * ((20000 * abs(prev - sessions) + prev) // (2 * prev)) / 100.0
       END::DOUBLE AS drop_off_from_prev_pct,
       CASE WHEN first > 0 THEN ((20000 * sessions + first) // (2 * first)) / 100.0 END::DOUBLE AS cumulative_conversion_pct
FROM r
))::BIGINT AS rows
UNION ALL
SELECT 'v_traffic_source' AS report, (SELECT count(*) FROM (
WITH ev AS (
  SELECT event_name, traffic_source.source AS source, traffic_source.medium AS medium,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), m AS (
  SELECT sid, sum(ms) AS ms_sum,
         count(*) FILTER (WHERE event_name = 'purchase') AS completions,
         count(*) FILTER (WHERE event_name = 'add_to_cart') AS starts
  FROM ev WHERE sid IS NOT NULL GROUP BY sid
), j AS (
  SELECT s.source, s.medium,
         CASE WHEN s.medium = 'organic' THEN 'Organic Search'
              WHEN s.medium IN ('cpc', 'paid', 'ppc') THEN 'Paid Search'
              WHEN s.medium = 'email' THEN 'Email'
              WHEN s.medium = 'referral' THEN 'Referral'
              WHEN s.medium IN ('social', 'social-network') THEN 'Organic Social'
              WHEN s.source = '(direct)' AND s.medium = '(none)' THEN 'Direct'
              ELSE 'Other' END AS channel_group,
         s.sid, m.ms_sum, m.completions, m.starts
  FROM ev s LEFT JOIN m ON s.sid = m.sid
  WHERE s.event_name = 'session_start'
), a AS (
  SELECT source, medium, channel_group,
         count(DISTINCT sid) AS sessions,
         count(DISTINCT CASE WHEN ms_sum > 10000 THEN sid END) AS engaged,
         sum(ms_sum) AS ms_total, count(ms_sum) AS ms_n,
         sum(completions) AS completions, sum(starts) AS starts
  FROM j GROUP BY source, medium, channel_group
)
SELECT source, medium, channel_group, sessions::BIGINT AS sessions, engaged::BIGINT AS engaged_sessions,
       CASE WHEN sessions > 0 THEN ((20000 * engaged + sessions) // (2 * sessions)) / 100.0 END::DOUBLE AS engagement_rate_pct,
       CASE WHEN ms_n > 0 THEN ((20 * ms_total + 1000 * ms_n) // (2000 * ms_n)) / 10.0 END::DOUBLE AS avg_engagement_seconds,
       completions::BIGINT AS cme_completions, starts::BIGINT AS cme_starts,
       CASE WHEN starts > 0 THEN ((20000 * completions + starts) // (2 * starts)) / 100.0 END::DOUBLE AS cme_completion_rate_pct
FROM a WHERE sessions >= 20
))::BIGINT AS rows
