-- Per parameter key: occurrence, slot use and repeats, over all events.
WITH rows AS (
  SELECT row_number() OVER () AS rid, event_name, event_params FROM web_events
), el AS (
  SELECT rid, event_name, event_params[i].key AS key, event_params[i].value AS v
  FROM rows, range(1, coalesce(len(event_params), 0) + 1) AS t(i)
), per_row AS (
  SELECT rid, event_name, key, count(*) AS occ,
         count(v.string_value) AS s, count(v.int_value) AS iv, count(v.float_value) AS f, count(v.double_value) AS d,
         count(*) FILTER (WHERE v.string_value IS NULL AND v.int_value IS NULL AND v.float_value IS NULL AND v.double_value IS NULL) AS e
  FROM el GROUP BY rid, event_name, key
)
SELECT key, count(*) AS events, sum(occ)::BIGINT AS occurrences, sum(s)::BIGINT AS string_slot, sum(iv)::BIGINT AS int_slot,
       sum(f)::BIGINT AS float_slot, sum(d)::BIGINT AS double_slot, sum(e)::BIGINT AS no_value,
       count(*) FILTER (WHERE occ >= 2) AS repeated_events, count(DISTINCT event_name) AS event_names
FROM per_row GROUP BY key
