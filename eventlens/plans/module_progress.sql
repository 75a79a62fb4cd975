-- Per module and lesson: sessions that viewed it, got at least as far, and stopped there.
WITH ev AS (
  SELECT user_pseudo_id AS cookie,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '^[^?#]*') AS url
  FROM (SELECT * FROM web_events UNION ALL SELECT * FROM course_events)
  WHERE shard BETWEEN '20201101' AND '20210131' AND event_name = 'page_view'
), seen AS (
  SELECT DISTINCT cookie, sid, regexp_extract(url, '^(.*?)/lesson-[0-9]{1,4}(/|$)', 1) AS module,
         regexp_extract(url, '/lesson-([0-9]{1,4})(/|$)', 1)::INTEGER AS lesson
  FROM ev WHERE cookie IS NOT NULL AND sid IS NOT NULL AND regexp_matches(url, '/lesson-[0-9]{1,4}(/|$)')
), progress AS (
  SELECT module, cookie, sid, max(lesson) AS furthest FROM seen WHERE contains(module, '/cme/') GROUP BY ALL
), lessons AS (
  SELECT module, lesson, count(*) AS viewed_sessions FROM seen WHERE contains(module, '/cme/') GROUP BY ALL
), found AS (
  SELECT l.module, l.lesson, l.viewed_sessions, count(*) FILTER (WHERE p.furthest >= l.lesson) AS reached_sessions,
         count(*) FILTER (WHERE p.furthest = l.lesson) AS stopped_sessions, count(*) AS sessions
  FROM lessons l JOIN progress p USING (module) GROUP BY ALL
)
SELECT * EXCLUDE (sessions), ((20000 * reached_sessions + sessions) // (2 * sessions)) / 100.0::DOUBLE AS reached_pct FROM found
