-- session_start rows with the totals of their session id (users merged).
WITH ev AS (
  SELECT user_pseudo_id, event_name, traffic_source,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131'
), m AS (
  SELECT sid, sum(ms)::BIGINT AS session_eng_ms,
         count(*) FILTER (WHERE event_name = 'purchase') AS cme_completions,
         count(*) FILTER (WHERE event_name = 'add_to_cart') AS cme_starts
  FROM ev WHERE sid IS NOT NULL GROUP BY sid
)
SELECT s.sid AS session_id, s.user_pseudo_id, s.traffic_source.source AS source, s.traffic_source.medium AS medium,
       s.traffic_source.name AS campaign,
       CASE WHEN s.traffic_source.medium = 'organic' THEN 'Organic Search'
            WHEN s.traffic_source.medium IN ('cpc', 'paid', 'ppc') THEN 'Paid Search'
            WHEN s.traffic_source.medium = 'email' THEN 'Email'
            WHEN s.traffic_source.medium = 'referral' THEN 'Referral'
            WHEN s.traffic_source.medium IN ('social', 'social-network') THEN 'Organic Social'
            WHEN s.traffic_source.source = '(direct)' AND s.traffic_source.medium = '(none)' THEN 'Direct'
            ELSE 'Other' END AS channel_group,
       m.session_eng_ms, m.cme_completions::BIGINT AS cme_completions, m.cme_starts::BIGINT AS cme_starts
FROM ev s LEFT JOIN m ON s.sid = m.sid
WHERE s.event_name = 'session_start'
