-- Channel per session.
SELECT dt, session_id, channel FROM {{classified_sessions}} AS c
