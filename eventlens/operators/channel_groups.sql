-- Every (source, medium) pair with its default channel group, events and users.
SELECT traffic_source.source AS source, traffic_source.medium AS medium,
       CASE WHEN traffic_source.medium = 'organic' THEN 'Organic Search'
            WHEN traffic_source.medium IN ('cpc', 'paid', 'ppc') THEN 'Paid Search'
            WHEN traffic_source.medium = 'email' THEN 'Email'
            WHEN traffic_source.medium = 'referral' THEN 'Referral'
            WHEN traffic_source.medium IN ('social', 'social-network') THEN 'Organic Social'
            WHEN traffic_source.source = '(direct)' AND traffic_source.medium = '(none)' THEN 'Direct'
            ELSE 'Other' END AS channel_group,
       count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM web_events GROUP BY 1, 2
