-- Distinct page URLs with report path, fixed-rule category and row count.
WITH l AS (
  SELECT list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location FROM web_events
), g AS (
  SELECT page_location, regexp_replace(split_part(page_location, '?', 1), '/$', '') AS page_path, count(*) AS urls
  FROM l WHERE page_location IS NOT NULL GROUP BY page_location
)
SELECT page_location, page_path,
       CASE WHEN contains(page_path, '/journal/') THEN 'Clinical Journal'
            WHEN contains(page_path, '/cme/') THEN 'CME Module'
            WHEN contains(page_path, '/symposium/') THEN 'Symposium'
            WHEN contains(page_path, '/news/') THEN 'News & Trials'
            WHEN contains(page_path, '/guide/') THEN 'Prescribing Guide'
            WHEN contains(page_path, '/product/') THEN 'Product'
            ELSE 'Other' END AS content_category,
       urls
FROM g
