-- Daily page views, sessions and pages per content category.
WITH ev AS (
  SELECT strptime(event_date, '%Y%m%d')::DATE AS date, user_pseudo_id,
         list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
         regexp_replace(split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '?', 1), '/$', '') AS page_path
  FROM web_events WHERE shard BETWEEN '20201101' AND '20210131' AND event_name = 'page_view'
)
SELECT date,
       CASE WHEN contains(page_path, '/journal/') THEN 'Clinical Journal'
            WHEN contains(page_path, '/cme/') THEN 'CME Module'
            WHEN contains(page_path, '/symposium/') THEN 'Symposium'
            WHEN contains(page_path, '/news/') THEN 'News & Trials'
            WHEN contains(page_path, '/guide/') THEN 'Prescribing Guide'
            WHEN contains(page_path, '/product/') THEN 'Product'
            ELSE 'Other' END AS content_category,
       count(*) AS page_views,
       count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND sid IS NOT NULL THEN (user_pseudo_id, sid) END) AS sessions,
       count(DISTINCT page_path) AS pages
FROM ev WHERE page_path IS NOT NULL GROUP BY 1, 2
