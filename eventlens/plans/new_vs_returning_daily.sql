-- Daily sessions and users by new, returning or unknown session number.
WITH ev AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS num
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), g AS (
  SELECT date, user_pseudo_id, sid, max(num) AS num FROM ev
  WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2, 3
)
SELECT date, CASE WHEN num = 1 THEN 'new' WHEN num > 1 THEN 'returning' ELSE 'unknown' END AS user_type,
       count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users
FROM g GROUP BY 1, 2
