-- Rows and distinct cookies per UTC hour and event name.
SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS window_start, event_name, count(*) AS events,
       count(DISTINCT user_pseudo_id) AS users
FROM web_events GROUP BY 1, 2
