-- Weekly cohorts by first active Monday-week, and retention in each later week.
WITH uw AS (
  SELECT DISTINCT user_pseudo_id, date_trunc('week', strptime(event_date, '%Y%m%d'))::DATE AS week
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND user_pseudo_id IS NOT NULL
), c AS (SELECT user_pseudo_id, min(week) AS cohort_week FROM uw GROUP BY 1),
cells AS (
  SELECT c.cohort_week, ((uw.week - c.cohort_week) // 7)::INTEGER AS week_offset, count(*) AS active_users
  FROM uw JOIN c USING (user_pseudo_id) GROUP BY 1, 2
), sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cells.cohort_week, week_offset, cohort_users, active_users,
       ((20000 * active_users + cohort_users) // (2 * cohort_users) / 100.0)::DOUBLE AS retention_pct
FROM cells JOIN sizes USING (cohort_week)
