-- One row per person: connected cookies and signed-in ids of both sites, with their activity.
WITH RECURSIVE ev AS (
  SELECT DISTINCT * FROM (SELECT * FROM web_events UNION ALL SELECT * FROM course_events)
  WHERE user_pseudo_id IS NOT NULL OR user_id IS NOT NULL
), e AS (
  SELECT DISTINCT user_pseudo_id AS c, user_id AS u FROM ev WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL
), linked AS (
  SELECT DISTINCT a.u AS u, b.u AS v FROM e a JOIN e b USING (c)
), reach(u, v) AS (
  SELECT u, v FROM linked UNION SELECT r.u, l.v FROM reach r JOIN linked l ON l.u = r.v
), of_uid AS (
  SELECT u, min(v) AS person FROM reach GROUP BY u
), of_cookie AS (
  SELECT DISTINCT c, person FROM e JOIN of_uid USING (u)
), rows AS (
  SELECT coalesce('u:' || coalesce(of_uid.person, of_cookie.person, user_id), 'c:' || user_pseudo_id) AS person_key, ev.*,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
  FROM ev LEFT JOIN of_uid ON of_uid.u = user_id LEFT JOIN of_cookie ON of_cookie.c = user_pseudo_id
)
SELECT person_key, count(DISTINCT user_pseudo_id) AS cookies, count(DISTINCT user_id) AS user_ids,
       make_timestamp(min(event_timestamp)) AS first_seen, make_timestamp(max(event_timestamp)) AS last_seen,
       count(DISTINCT event_date) AS active_days,
       count(DISTINCT (user_pseudo_id, sid)) FILTER (WHERE user_pseudo_id IS NOT NULL AND sid IS NOT NULL) AS sessions,
       count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       count(*) FILTER (WHERE event_name = 'purchase') AS cme_completions, sum(ms)::BIGINT AS total_eng_ms
FROM rows GROUP BY person_key
