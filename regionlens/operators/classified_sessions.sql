-- Classified sessions: one labelled row per (dt, session_id) of raw web events.
SELECT * EXCLUDE (rule) FROM {{ruled_sessions}} AS r
