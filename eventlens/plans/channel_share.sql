-- Sessions and share of all reported sessions per channel group.
WITH traffic AS (
WITH ev AS (
  SELECT event_name, traffic_source.source AS source, traffic_source.medium AS medium,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), m AS (
  SELECT sid, sum(ms) AS ms_sum,
         count(*) FILTER (WHERE event_name = 'purchase') AS completions,
         count(*) FILTER (WHERE event_name = 'add_to_cart') AS starts
  FROM ev WHERE sid IS NOT NULL GROUP BY sid
), j AS (
  SELECT s.source, s.medium,
         CASE WHEN s.medium = 'organic' THEN 'Organic Search'
              WHEN s.medium IN ('cpc', 'paid', 'ppc') THEN 'Paid Search'
              WHEN s.medium = 'email' THEN 'Email'
              WHEN s.medium = 'referral' THEN 'Referral'
              WHEN s.medium IN ('social', 'social-network') THEN 'Organic Social'
              WHEN s.source = '(direct)' AND s.medium = '(none)' THEN 'Direct'
              ELSE 'Other' END AS channel_group,
         s.sid, m.ms_sum, m.completions, m.starts
  FROM ev s LEFT JOIN m ON s.sid = m.sid
  WHERE s.event_name = 'session_start'
), a AS (
  SELECT source, medium, channel_group,
         count(DISTINCT sid) AS sessions,
         count(DISTINCT CASE WHEN ms_sum > 10000 THEN sid END) AS engaged,
         sum(ms_sum) AS ms_total, count(ms_sum) AS ms_n,
         sum(completions) AS completions, sum(starts) AS starts
  FROM j GROUP BY source, medium, channel_group
)
SELECT source, medium, channel_group, sessions::BIGINT AS sessions, engaged::BIGINT AS engaged_sessions,
       CASE WHEN sessions > 0 THEN ((20000 * engaged + sessions) // (2 * sessions)) / 100.0 END::DOUBLE AS engagement_rate_pct,
       CASE WHEN ms_n > 0 THEN ((20 * ms_total + 1000 * ms_n) // (2000 * ms_n)) / 10.0 END::DOUBLE AS avg_engagement_seconds,
       completions::BIGINT AS cme_completions, starts::BIGINT AS cme_starts,
       CASE WHEN starts > 0 THEN ((20000 * completions + starts) // (2 * starts)) / 100.0 END::DOUBLE AS cme_completion_rate_pct
FROM a WHERE sessions >= 20
)
SELECT channel_group, sum(sessions)::BIGINT AS sessions, (sum(sessions) / (SELECT sum(sessions) FROM traffic))::DOUBLE AS share
FROM traffic GROUP BY 1
