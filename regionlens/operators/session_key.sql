-- Session key of every sessioned event.
SELECT dt, event_timestamp, user_pseudo_id, sid, user_pseudo_id || '-' || CAST(sid AS VARCHAR) AS session_id
FROM {{flatten_events}} AS f
WHERE sid IS NOT NULL
