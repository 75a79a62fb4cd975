-- Flat typed events: context fields and the documented parameters as columns.
SELECT strptime(event_date, '%Y%m%d')::DATE AS event_date,
       make_timestamp(event_timestamp) AS event_time,
       event_name, user_pseudo_id, user_id, platform,
       traffic_source.source AS source, traffic_source.medium AS medium, traffic_source.name AS campaign,
       geo.country AS country, geo.region AS region, device.category AS device_category, device.browser AS browser,
       list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
       list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS session_number,
       list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
       list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS page_referrer,
       list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
       list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
       list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.int_value AS session_engaged,
       list_filter(event_params, lambda p: p.key = 'entrances')[1].value.int_value AS entrances,
       list_filter(event_params, lambda p: p.key = 'percent_scrolled')[1].value.int_value AS percent_scrolled,
       shard
FROM web_events
