-- Distinct event rows, all eleven columns compared.
SELECT DISTINCT event_date, event_name, event_timestamp, user_pseudo_id, user_id, traffic_source, platform, geo, device, event_params, shard
FROM web_events
