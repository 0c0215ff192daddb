-- Typed parameter values of each event.
SELECT
  event_timestamp, user_pseudo_id, event_name,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
  list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS ga_session_number,
  list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location
FROM web_events
