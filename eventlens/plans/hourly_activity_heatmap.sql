-- Events, page views and users by weekday and hour of site time (UTC-5).
WITH ev AS (
  SELECT make_timestamp(event_timestamp - 18000000000) AS lt, event_name, user_pseudo_id
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
)
SELECT isodow(lt)::INTEGER AS weekday, hour(lt)::INTEGER AS hour, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views, count(DISTINCT user_pseudo_id) AS users
FROM ev GROUP BY 1, 2
