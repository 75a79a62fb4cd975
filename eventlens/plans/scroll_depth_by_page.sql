-- Per page and scroll depth: scroll events, and visits that went at least so deep.
WITH ev AS (
  SELECT regexp_replace(split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '?', 1), '/$', '') AS page_path,
         user_pseudo_id AS cookie,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         CASE WHEN event_name = 'scroll'
              THEN list_filter(event_params, lambda p: p.key = 'percent_scrolled')[1].value.int_value END AS depth
  FROM (SELECT * FROM web_events UNION ALL SELECT * FROM course_events)
  WHERE shard BETWEEN '20201101' AND '20210131' AND event_name IN ('page_view', 'scroll')
), visits AS (
  SELECT page_path, cookie, sid, max(depth) AS deepest FROM ev
  WHERE page_path IS NOT NULL AND cookie IS NOT NULL AND sid IS NOT NULL GROUP BY ALL
), levels AS (
  SELECT page_path, depth, count(*) AS scroll_events FROM ev
  WHERE page_path IS NOT NULL AND cookie IS NOT NULL AND sid IS NOT NULL AND depth IS NOT NULL GROUP BY ALL
), found AS (
  SELECT l.page_path, l.depth, l.scroll_events, count(*) FILTER (WHERE v.deepest >= l.depth) AS reached_visits, count(*) AS page_visits
  FROM levels l JOIN visits v USING (page_path) GROUP BY ALL
)
SELECT *, ((20000 * reached_visits + page_visits) // (2 * page_visits)) / 100.0::DOUBLE AS reached_pct FROM found
