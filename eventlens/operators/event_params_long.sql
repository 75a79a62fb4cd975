-- One row per parameter element with its 0-based position.
SELECT shard, event_date, event_name, event_timestamp, user_pseudo_id,
       (i - 1)::INTEGER AS param_index,
       event_params[i].key AS key,
       event_params[i].value.string_value AS string_value,
       event_params[i].value.int_value AS int_value,
       event_params[i].value.float_value AS float_value,
       event_params[i].value.double_value AS double_value
FROM web_events, range(1, coalesce(len(event_params), 0) + 1) AS t(i)
