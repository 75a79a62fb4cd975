-- Per shard: rows, distinct rows, late and early rows, lag and missing fields.
WITH d AS (
  SELECT *, count(*) AS n FROM web_events GROUP BY ALL
)
SELECT shard, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS duplicate_rows,
       coalesce(sum(n) FILTER (WHERE event_date < shard), 0)::BIGINT AS late_rows,
       coalesce(sum(n) FILTER (WHERE event_date > shard), 0)::BIGINT AS early_rows,
       coalesce(max(date_diff('day', try_strptime(event_date, '%Y%m%d'), try_strptime(shard, '%Y%m%d')))
                FILTER (WHERE event_date < shard), 0)::INTEGER AS max_lag_days,
       coalesce(sum(n) FILTER (WHERE NOT coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) > 0, false)), 0)::BIGINT AS no_session_id_rows,
       coalesce(sum(n) FILTER (WHERE event_params IS NULL OR len(event_params) = 0), 0)::BIGINT AS no_params_rows,
       coalesce(sum(n) FILTER (WHERE user_pseudo_id IS NULL), 0)::BIGINT AS no_user_rows
FROM d GROUP BY shard
