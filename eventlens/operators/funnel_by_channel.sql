-- CME funnel stage counts per channel group found among each group's funnel rows.
WITH ev AS (
  SELECT user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         CASE WHEN traffic_source.medium = 'organic' THEN 'Organic Search'
              WHEN traffic_source.medium IN ('cpc', 'paid', 'ppc') THEN 'Paid Search'
              WHEN traffic_source.medium = 'email' THEN 'Email'
              WHEN traffic_source.medium = 'referral' THEN 'Referral'
              WHEN traffic_source.medium IN ('social', 'social-network') THEN 'Organic Social'
              WHEN traffic_source.source = '(direct)' AND traffic_source.medium = '(none)' THEN 'Direct'
              ELSE 'Other' END AS channel_group
  FROM web_events
  WHERE shard BETWEEN '20201101' AND '20210131'
    AND event_name IN ('page_view', 'add_to_cart', 'purchase') AND len(event_params) > 0
), g AS (
  SELECT user_pseudo_id, sid, bool_or(event_name = 'page_view') AS s1, bool_or(event_name = 'add_to_cart') AS s2,
         bool_or(event_name = 'purchase') AS s3
  FROM ev GROUP BY user_pseudo_id, sid
), ch AS (SELECT DISTINCT user_pseudo_id, sid, channel_group FROM ev),
cells AS (
  SELECT ch.channel_group, 1 AS stage_order, ch.user_pseudo_id, ch.sid FROM ch JOIN g ON ch.user_pseudo_id IS NOT DISTINCT FROM g.user_pseudo_id AND ch.sid IS NOT DISTINCT FROM g.sid WHERE g.s1
  UNION ALL
  SELECT ch.channel_group, 2, ch.user_pseudo_id, ch.sid FROM ch JOIN g ON ch.user_pseudo_id IS NOT DISTINCT FROM g.user_pseudo_id AND ch.sid IS NOT DISTINCT FROM g.sid WHERE g.s2
  UNION ALL
  SELECT ch.channel_group, 3, ch.user_pseudo_id, ch.sid FROM ch JOIN g ON ch.user_pseudo_id IS NOT DISTINCT FROM g.user_pseudo_id AND ch.sid IS NOT DISTINCT FROM g.sid WHERE g.s3
)
SELECT channel_group, cells.stage_order::INTEGER AS stage_order,
       CASE cells.stage_order WHEN 1 THEN 'Stage 1: Content view' WHEN 2 THEN 'Stage 2: CME module start' ELSE 'Stage 3: CME module complete' END AS funnel_stage,
       count(DISTINCT user_pseudo_id) AS users, count(DISTINCT sid) AS sessions
FROM cells GROUP BY channel_group, cells.stage_order
