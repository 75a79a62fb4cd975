-- Per professional and module: status, first times, lessons viewed and study time, repeated deliveries counted once.
WITH ev AS (
  SELECT DISTINCT * FROM (SELECT * FROM web_events UNION ALL SELECT * FROM course_events) WHERE user_id IS NOT NULL
), pages AS (
  SELECT user_id, event_name, event_timestamp AS ts,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms,
         regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '^[^?#]*') AS url
  FROM ev
), found AS (
  SELECT *, regexp_extract(url, '^(.*?)/lesson-[0-9]{1,4}(/|$)', 1) AS module,
         regexp_extract(url, '/lesson-([0-9]{1,4})(/|$)', 1)::INTEGER AS lesson
  FROM pages WHERE regexp_matches(url, '/lesson-[0-9]{1,4}(/|$)')
), records AS (
  SELECT user_id, module, min(ts) AS seen, min(ts) FILTER (WHERE event_name = 'add_to_cart') AS started,
         min(ts) FILTER (WHERE event_name = 'purchase') AS completed,
         count(DISTINCT lesson) FILTER (WHERE event_name = 'page_view') AS lessons_viewed, coalesce(sum(ms), 0) AS ms
  FROM found WHERE contains(module, '/cme/') GROUP BY ALL
)
SELECT user_id, module,
       CASE WHEN completed IS NOT NULL THEN 'completed' WHEN started IS NOT NULL THEN 'started' ELSE 'viewed' END AS status,
       make_timestamp(seen) AS first_seen, make_timestamp(started) AS started_at, make_timestamp(completed) AS completed_at,
       lessons_viewed, ms / 60000.0::DOUBLE AS study_minutes
FROM records
