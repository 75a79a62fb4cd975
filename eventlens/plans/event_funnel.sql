-- CME funnel (SQL formulation for tests): three stage rows, open and unordered.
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
