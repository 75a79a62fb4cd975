-- Every calendar day of the report range with its shard's rows.
WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS shard FROM range(DATE '2020-11-01', DATE '2021-02-01', INTERVAL 1 DAY) AS t(d)
), c AS (
  SELECT shard, count(*) AS rows, count(*) FILTER (WHERE event_date = shard) AS own FROM web_events GROUP BY shard
)
SELECT days.shard, coalesce(c.rows, 0)::BIGINT AS rows, coalesce(c.rows, 0) > 0 AS present, coalesce(c.own, 0)::BIGINT AS own_date_rows
FROM days LEFT JOIN c USING (shard)
