-- Sessions by what the tag says about engagement and what the wider rule says.
WITH ev AS (
  SELECT user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms,
         list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value AS tag
  FROM (SELECT * FROM web_events UNION ALL SELECT * FROM course_events) WHERE shard BETWEEN '20201101' AND '20210131'
), s AS (
  SELECT max(CASE WHEN coalesce(tag.int_value::VARCHAR, tag.string_value) IN ('0', '1')
                  THEN coalesce(tag.int_value::VARCHAR, tag.string_value)::INTEGER END) AS tagged,
         (coalesce(sum(ms) > 10000, false) OR count(*) FILTER (WHERE event_name = 'page_view') >= 2
          OR count(*) FILTER (WHERE event_name = 'purchase') >= 1)::INTEGER AS engaged
  FROM ev WHERE sid IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id, sid
), n AS (SELECT tagged, engaged, count(*) AS sessions FROM s GROUP BY ALL)
SELECT n.*, ((20000 * sessions + t) // (2 * t)) / 100.0::DOUBLE AS share_pct, coalesce(tagged, 0) = engaged AS agrees
FROM n, (SELECT sum(sessions)::BIGINT AS t FROM n) AS total
