-- Per re-export: its rows, sessions and completions against the shard's content just before it.
WITH exports AS (
  SELECT shard, exported_at, lag(exported_at) OVER (PARTITION BY shard ORDER BY exported_at) AS earlier
  FROM (SELECT DISTINCT shard, exported_at FROM redelivered_events)
), contents AS (
  SELECT *, NULL::TIMESTAMPTZ AS exported_at FROM web_events UNION ALL BY NAME SELECT * FROM redelivered_events
), sides AS (
  SELECT e.shard, e.exported_at AS export, c.exported_at IS NOT DISTINCT FROM e.exported_at AS is_after,
         c.* EXCLUDE (shard, exported_at), list_filter(c.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM exports e JOIN contents c ON c.shard = e.shard
   AND (c.exported_at IS NOT DISTINCT FROM e.exported_at OR c.exported_at IS NOT DISTINCT FROM e.earlier)
), copies AS (
  SELECT shard, export, count(*) FILTER (WHERE NOT is_after) AS b, count(*) FILTER (WHERE is_after) AS a
  FROM sides GROUP BY shard, export, event_date, event_name, event_timestamp, user_pseudo_id, user_id, traffic_source, platform, geo, device, event_params
), changed AS (
  SELECT shard, export, sum(b)::BIGINT AS rows_before, sum(a)::BIGINT AS rows_after, sum(least(a, b))::BIGINT AS rows_unchanged FROM copies GROUP BY ALL
), kept AS (
  SELECT shard, export,
         count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE NOT is_after AND user_pseudo_id IS NOT NULL AND sid IS NOT NULL) AS sessions_before,
         count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE is_after AND user_pseudo_id IS NOT NULL AND sid IS NOT NULL) AS sessions_after,
         count(*) FILTER (WHERE NOT is_after AND event_name = 'purchase') AS completions_before,
         count(*) FILTER (WHERE is_after AND event_name = 'purchase') AS completions_after
  FROM sides GROUP BY ALL
)
SELECT shard, export AS exported_at, rows_before, rows_after, rows_unchanged, rows_after - rows_unchanged AS rows_added,
       rows_before - rows_unchanged AS rows_removed, sessions_before, sessions_after, completions_before, completions_after
FROM changed JOIN kept USING (shard, export)
