-- Session ids carried by two or more cookies.
WITH ev AS (
  SELECT user_pseudo_id, event_timestamp, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events
)
SELECT sid AS session_id, count(DISTINCT user_pseudo_id) AS users, count(*) AS events,
       make_timestamp(min(event_timestamp)) AS first_event, make_timestamp(max(event_timestamp)) AS last_event
FROM ev WHERE sid IS NOT NULL GROUP BY sid HAVING count(DISTINCT user_pseudo_id) >= 2
