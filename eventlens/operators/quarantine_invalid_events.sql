-- Rows failing any validation check, with the sorted names of the failed checks.
WITH c AS (
  SELECT shard, event_date, event_name, event_timestamp, user_pseudo_id,
         list_filter([
           CASE WHEN NOT coalesce(regexp_full_match(event_name, '[a-z][a-z0-9_]*'), false) THEN 'bad_name' END,
           CASE WHEN event_date IS DISTINCT FROM strftime(make_timestamp(event_timestamp - 18000000000), '%Y%m%d') THEN 'date_mismatch' END,
           CASE WHEN event_params IS NULL OR len(event_params) = 0 THEN 'no_params' END,
           CASE WHEN NOT coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) > 0, false) THEN 'no_session_id' END,
           CASE WHEN user_pseudo_id IS NULL THEN 'no_user' END,
           CASE WHEN len(list_distinct(list_transform(event_params, lambda p: coalesce(p.key, chr(0))))) < len(event_params) THEN 'repeated_key' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM web_events
)
SELECT * FROM c WHERE len(reasons) > 0
