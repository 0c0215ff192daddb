-- Raw events that carry an integer ga_session_id.
SELECT * FROM web_events
WHERE len(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) > 0
