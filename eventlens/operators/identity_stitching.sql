-- Cookies linked into persons: connected components over rows carrying both ids.
WITH RECURSIVE e AS (
  SELECT DISTINCT user_pseudo_id AS c, user_id AS u FROM web_events WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL
), reach(c, u) AS (
  SELECT c, u FROM e
  UNION
  SELECT e2.c, r.u FROM reach r JOIN e e1 ON e1.c = r.c JOIN e e2 ON e2.u = e1.u
), lab AS (SELECT c, min(u) AS person_key FROM reach GROUP BY c),
uid_lab AS (SELECT DISTINCT e.u, l.person_key FROM e JOIN lab l ON l.c = e.c),
sizes AS (
  SELECT person_key, (SELECT count(*) FROM lab l2 WHERE l2.person_key = k.person_key) AS cookies,
         (SELECT count(DISTINCT u) FROM uid_lab x WHERE x.person_key = k.person_key) AS user_ids
  FROM (SELECT DISTINCT person_key FROM lab) k
)
SELECT lab.c AS user_pseudo_id, lab.person_key, sizes.cookies, sizes.user_ids FROM lab JOIN sizes USING (person_key)
