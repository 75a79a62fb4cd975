-- Users, sessions, engaged sessions and engagement rate by country and region.
WITH ev AS (
  SELECT geo.country AS country, geo.region AS region, user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), tot AS (
  SELECT user_pseudo_id, sid, coalesce(sum(ms) > 10000, false) AS engaged FROM ev
  WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
), combo AS (
  SELECT DISTINCT country, region, user_pseudo_id, sid FROM ev WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
), s AS (
  SELECT country, region, count(*) AS sessions, count(*) FILTER (WHERE engaged) AS engaged_sessions
  FROM combo JOIN tot USING (user_pseudo_id, sid) GROUP BY 1, 2
), b AS (SELECT country, region, count(DISTINCT user_pseudo_id) AS users FROM ev GROUP BY 1, 2)
SELECT b.country, b.region, b.users, coalesce(s.sessions, 0) AS sessions, coalesce(s.engaged_sessions, 0) AS engaged_sessions,
       CASE WHEN s.sessions > 0 THEN ((20000 * s.engaged_sessions + s.sessions) // (2 * s.sessions)) / 100.0 END::DOUBLE AS engagement_rate_pct
FROM b LEFT JOIN s ON b.country IS NOT DISTINCT FROM s.country AND b.region IS NOT DISTINCT FROM s.region
