-- Completions credited to the channels of the visits in the 30 days before them.
WITH ev AS (
  SELECT DISTINCT * FROM web_events
  WHERE shard BETWEEN '20201101' AND '20210131' AND event_name IN ('page_view', 'purchase')
), views AS (
  SELECT user_pseudo_id AS cookie, event_timestamp AS ts,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS loc,
         list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS ref
  FROM ev WHERE event_name = 'page_view'
), firsts AS (
  SELECT *, string_split(CASE WHEN contains(loc, '?') THEN split_part(substr(loc, strpos(loc, '?') + 1), '#', 1) END, '&') AS items,
         CASE WHEN contains(ref, '://') THEN lower(regexp_extract(substr(ref, strpos(ref, '://') + 3), '^[^/?#]*')) END AS rh,
         CASE WHEN contains(loc, '://') THEN lower(regexp_extract(substr(loc, strpos(loc, '://') + 3), '^[^/?#]*')) END AS lh
  FROM views WHERE cookie IS NOT NULL AND sid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cookie, sid ORDER BY ts, loc NULLS LAST, ref NULLS LAST) = 1
), tagged AS (
  SELECT *, substr(list_filter(items, lambda x: starts_with(x, 'utm_source='))[1], 12) AS source,
         substr(list_filter(items, lambda x: starts_with(x, 'utm_medium='))[1], 12) AS medium
  FROM firsts
), touches AS (
  SELECT cookie, sid, ts,
         CASE WHEN medium IS NULL THEN CASE WHEN rh IS NOT NULL AND rh IS DISTINCT FROM lh THEN 'Referral' ELSE 'Direct' END
              WHEN medium = 'organic' THEN 'Organic Search'
              WHEN medium IN ('cpc', 'paid', 'ppc') THEN 'Paid Search'
              WHEN medium = 'email' THEN 'Email'
              WHEN medium = 'referral' THEN 'Referral'
              WHEN medium IN ('social', 'social-network') THEN 'Organic Social'
              WHEN source = '(direct)' AND medium = '(none)' THEN 'Direct'
              ELSE 'Other' END AS channel
  FROM tagged
), done AS (
  SELECT row_number() OVER () AS id, user_pseudo_id AS cookie, event_timestamp AS ts FROM ev WHERE event_name = 'purchase'
), path AS (
  SELECT d.id, coalesce(t.channel, 'Unattributed') AS channel, count(*) OVER (PARTITION BY d.id) AS n,
         row_number() OVER (PARTITION BY d.id ORDER BY t.ts, t.sid) AS place
  FROM done d LEFT JOIN touches t ON t.cookie = d.cookie AND t.ts BETWEEN d.ts - 30 * 86400000000 AND d.ts
)
SELECT channel, count(*) FILTER (WHERE place = 1) AS first_touch, count(*) FILTER (WHERE place = n) AS last_touch,
       sum(1.0::DOUBLE / n) AS linear, count(DISTINCT id) AS assisted
FROM path GROUP BY 1
