-- Events, users, sessions and engaged sessions by platform, device category and browser.
WITH ev AS (
  SELECT platform, device.category AS device_category, device.browser AS browser, user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), tot AS (
  SELECT user_pseudo_id, sid, coalesce(sum(ms) > 10000, false) AS engaged FROM ev
  WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2
), combo AS (
  SELECT DISTINCT platform, device_category, browser, user_pseudo_id, sid FROM ev
  WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL
), s AS (
  SELECT platform, device_category, browser, count(*) AS sessions, count(*) FILTER (WHERE engaged) AS engaged_sessions
  FROM combo JOIN tot USING (user_pseudo_id, sid) GROUP BY 1, 2, 3
), b AS (
  SELECT platform, device_category, browser, count(*) AS events, count(DISTINCT user_pseudo_id) AS users FROM ev GROUP BY 1, 2, 3
)
SELECT b.platform, b.device_category, b.browser, b.events, b.users,
       coalesce(s.sessions, 0) AS sessions, coalesce(s.engaged_sessions, 0) AS engaged_sessions
FROM b LEFT JOIN s ON b.platform IS NOT DISTINCT FROM s.platform AND b.device_category IS NOT DISTINCT FROM s.device_category
  AND b.browser IS NOT DISTINCT FROM s.browser
