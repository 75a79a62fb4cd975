-- Landed rows: every row whose event_date and shard are valid yyyyMMdd dates and whose timestamp is present.
SELECT * FROM web_events
WHERE regexp_full_match(event_date, '[0-9]{8}') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
  AND regexp_full_match(shard, '[0-9]{8}') AND try_strptime(shard, '%Y%m%d') IS NOT NULL
  AND event_timestamp IS NOT NULL
