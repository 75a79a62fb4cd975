-- Events with export names replaced by site names where the mapping has them.
SELECT w.event_date, coalesce(m.domain_name, w.event_name) AS event_name, w.event_timestamp, w.user_pseudo_id, w.user_id,
       w.traffic_source, w.platform, w.geo, w.device, w.event_params, w.shard
FROM web_events w LEFT JOIN event_name_map m ON w.event_name = m.export_name
