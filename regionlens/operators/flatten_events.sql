-- One flat row per raw event.
SELECT
  CAST(strptime(event_date, '%Y%m%d') AS DATE) AS dt,
  user_pseudo_id,
  event_timestamp,
  event_name,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
  geo.country AS country,
  geo.region AS region,
  geo.city AS city,
  coalesce(
    list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.string_value,
    CAST(list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.int_value AS VARCHAR)
  ) AS engaged,
  ecommerce.purchase_revenue AS purchase_revenue,
  collected_traffic_source.manual_source AS src,
  collected_traffic_source.manual_medium AS med,
  collected_traffic_source.gclid AS gclid
FROM web_events
WHERE {{event_filter}}
