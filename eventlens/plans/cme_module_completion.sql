-- Per CME module page: starts, completions, completing sessions, rate and median minutes to complete.
WITH ev AS (
  SELECT user_pseudo_id, event_name, event_timestamp AS ts,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         regexp_replace(split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '?', 1), '/$', '') AS module
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND event_name IN ('add_to_cart', 'purchase')
), m AS (SELECT * FROM ev WHERE contains(module, '/cme/')),
c AS (
  SELECT module, count(*) FILTER (WHERE event_name = 'add_to_cart') AS starts, count(*) FILTER (WHERE event_name = 'purchase') AS completions
  FROM m GROUP BY 1
),
st AS (
  SELECT module, user_pseudo_id, sid, min(ts) AS t_start FROM m
  WHERE event_name = 'add_to_cart' AND user_pseudo_id IS NOT NULL AND sid IS NOT NULL GROUP BY 1, 2, 3
),
dn AS (
  SELECT st.module, st.user_pseudo_id, st.sid, st.t_start, min(m.ts) AS t_done FROM st JOIN m USING (module, user_pseudo_id, sid)
  WHERE m.event_name = 'purchase' AND m.ts >= st.t_start GROUP BY 1, 2, 3, 4
),
agg AS (
  SELECT c.module, c.starts, c.completions,
         (SELECT count(*) FROM st WHERE st.module = c.module) AS starting,
         (SELECT count(*) FROM dn WHERE dn.module = c.module) AS completing,
         (SELECT median((t_done - t_start) / 60000000.0) FROM dn WHERE dn.module = c.module) AS med
  FROM c
)
SELECT module, starts, completions, starting AS starting_sessions, completing AS completing_sessions,
       CASE WHEN starting > 0 THEN ((20000 * completing + starting) // (2 * starting)) / 100.0 END::DOUBLE AS completion_rate_pct,
       med::DOUBLE AS median_minutes
FROM agg
