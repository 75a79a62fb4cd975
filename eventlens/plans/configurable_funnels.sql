-- Every funnel of the stage table as an open funnel, with drop-off and conversion.
WITH st AS (SELECT DISTINCT * FROM funnel_stages),
ev AS (
  SELECT user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND len(event_params) > 0
), reached AS (
  SELECT DISTINCT st.funnel_name, st.stage_order, ev.user_pseudo_id, ev.sid FROM ev JOIN st ON ev.event_name = st.event_name
), c AS (
  SELECT funnel_name, stage_order, count(DISTINCT user_pseudo_id) AS users, count(DISTINCT sid) AS sessions FROM reached GROUP BY 1, 2
), j AS (
  SELECT st.funnel_name, st.stage_order, st.funnel_stage, coalesce(c.users, 0) AS users, coalesce(c.sessions, 0) AS sessions
  FROM (SELECT DISTINCT funnel_name, stage_order, funnel_stage FROM st) st LEFT JOIN c USING (funnel_name, stage_order)
), r AS (
  SELECT *, lag(sessions) OVER (PARTITION BY funnel_name ORDER BY stage_order) AS prev,
         first_value(sessions) OVER (PARTITION BY funnel_name ORDER BY stage_order) AS first FROM j
)
SELECT funnel_name, stage_order::INTEGER AS stage_order, funnel_stage, users::BIGINT AS users, sessions::BIGINT AS sessions,
       CASE WHEN prev > 0 THEN
         (CASE WHEN prev >= sessions THEN 1 ELSE -1 END) * ((20000 * abs(prev - sessions) + prev) // (2 * prev)) / 100.0
       END::DOUBLE AS drop_off_from_prev_pct,
       CASE WHEN first > 0 THEN ((20000 * sessions + first) // (2 * first)) / 100.0 END::DOUBLE AS cumulative_conversion_pct
FROM r
