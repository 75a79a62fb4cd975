-- CME stage flags per (user, session id), NULLs as values.
WITH ev AS (
  SELECT user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid
  FROM web_events
  WHERE shard BETWEEN '20201101' AND '20210131'
    AND event_name IN ('page_view', 'add_to_cart', 'purchase') AND len(event_params) > 0
)
SELECT user_pseudo_id, sid AS session_id,
       max(CASE WHEN event_name = 'page_view' THEN 1 ELSE 0 END)::INTEGER AS saw_content,
       max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END)::INTEGER AS started_module,
       max(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END)::INTEGER AS completed_module
FROM ev GROUP BY user_pseudo_id, sid
