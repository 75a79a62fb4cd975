-- Users, sessions, module starts and completions by first-touch campaign, source and medium.
WITH ev AS (
  SELECT traffic_source.name AS campaign, traffic_source.source AS source, traffic_source.medium AS medium,
         user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), a AS (
  SELECT campaign, source, medium, count(DISTINCT user_pseudo_id) AS users,
         count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN (user_pseudo_id, sid) END) AS sessions,
         count(*) FILTER (WHERE event_name = 'add_to_cart') AS starts,
         count(*) FILTER (WHERE event_name = 'purchase') AS completions
  FROM ev GROUP BY 1, 2, 3
)
SELECT campaign, source, medium, users, sessions, starts AS cme_starts, completions AS cme_completions,
       CASE WHEN starts > 0 THEN ((20000 * completions + starts) // (2 * starts)) / 100.0 END::DOUBLE AS cme_completion_rate_pct
FROM a
