-- Inactivity sessions (gap over 30 minutes) per cookie over the report range.
WITH ev AS (
  SELECT user_pseudo_id, event_timestamp AS ts,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND user_pseudo_id IS NOT NULL
), f AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000000 THEN 1 ELSE 0 END AS brk
  FROM ev WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY ts)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_pseudo_id ORDER BY ts, brk DESC ROWS UNBOUNDED PRECEDING) AS n FROM f
)
SELECT user_pseudo_id, make_timestamp(min(ts)) AS session_start, make_timestamp(max(ts)) AS session_end,
       count(*) AS events, count(DISTINCT sid) AS tagged_ids
FROM s GROUP BY user_pseudo_id, n
