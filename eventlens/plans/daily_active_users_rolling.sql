-- DAU, WAU and MAU per date with rows, as distinct cookies over trailing windows.
WITH ud AS (
  SELECT DISTINCT user_pseudo_id, strptime(event_date, '%Y%m%d')::DATE AS date
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND user_pseudo_id IS NOT NULL
), d AS (SELECT DISTINCT date FROM ud)
SELECT d.date,
       count(DISTINCT ud.user_pseudo_id) FILTER (WHERE ud.date = d.date) AS dau,
       count(DISTINCT ud.user_pseudo_id) FILTER (WHERE ud.date > d.date - INTERVAL 7 DAY) AS wau,
       count(DISTINCT ud.user_pseudo_id) AS mau
FROM d JOIN ud ON ud.date <= d.date AND ud.date > d.date - INTERVAL 28 DAY
GROUP BY d.date
