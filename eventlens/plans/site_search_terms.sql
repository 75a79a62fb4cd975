-- Normalised site search terms with searches, sessions, users and raw variants.
WITH ev AS (
  SELECT user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value AS raw
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND event_name = 'view_search_results'
), t AS (
  SELECT user_pseudo_id, sid, raw, trim(regexp_replace(lower(raw), '\s+', ' ', 'g')) AS term FROM ev
)
SELECT term, count(*) AS searches,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN (user_pseudo_id, sid) END) AS sessions,
       count(DISTINCT user_pseudo_id) AS users, count(DISTINCT raw) AS variants
FROM t WHERE term IS NOT NULL AND term <> '' GROUP BY term
