-- Landed events with each redelivered shard replaced by its latest re-export.
WITH latest AS (SELECT shard, max(exported_at) AS exported_at FROM redelivered_events GROUP BY shard)
SELECT * FROM web_events WHERE shard NOT IN (SELECT shard FROM latest)
UNION ALL
SELECT r.event_date, r.event_name, r.event_timestamp, r.user_pseudo_id, r.user_id, r.traffic_source, r.platform, r.geo, r.device,
       r.event_params, r.shard
FROM redelivered_events r JOIN latest l ON r.shard = l.shard AND r.exported_at = l.exported_at
