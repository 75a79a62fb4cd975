-- Overall completion rate from the daily report rows, to one decimal.
WITH daily AS (
WITH ev AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), g AS (
  SELECT date, sid, user_pseudo_id, SUM(ms) AS ms_sum,
         count(*) FILTER (WHERE event_name = 'purchase') AS completions,
         count(*) FILTER (WHERE event_name = 'add_to_cart') AS starts,
         count(*) FILTER (WHERE event_name = 'begin_checkout') AS downloads
  FROM ev WHERE sid IS NOT NULL GROUP BY date, sid, user_pseudo_id
), d AS (
  SELECT date, count(DISTINCT sid) AS sessions,
         count(DISTINCT CASE WHEN ms_sum > 10000 THEN sid END) AS engaged,
         sum(ms_sum) AS ms_total, count(ms_sum) AS ms_n,
         sum(downloads) AS downloads, sum(completions) AS completions, sum(starts) AS starts
  FROM g GROUP BY date
)
SELECT date,
       sessions::BIGINT AS sessions,
       engaged::BIGINT AS engaged_sessions,
       CASE WHEN sessions > 0 THEN ((20000 * engaged + sessions) // (2 * sessions)) / 100.0 END::DOUBLE AS engagement_rate_pct,
       CASE WHEN ms_n > 0 THEN ((20 * ms_total + 1000 * ms_n) // (2000 * ms_n)) / 10.0 END::DOUBLE AS avg_engagement_seconds,
       downloads::BIGINT AS pdf_downloads,
       completions::BIGINT AS cme_completions,
       starts::BIGINT AS cme_starts,
       CASE WHEN starts > 0 THEN ((20000 * completions + starts) // (2 * starts)) / 100.0 END::DOUBLE AS cme_completion_rate_pct
FROM d
)
SELECT sum(cme_completions)::BIGINT AS cme_completions, sum(cme_starts)::BIGINT AS cme_starts,
       CASE WHEN sum(cme_starts) > 0 THEN ((2000 * sum(cme_completions) + sum(cme_starts)) // (2 * sum(cme_starts))) / 10.0 END::DOUBLE AS completion_rate_pct
FROM daily
