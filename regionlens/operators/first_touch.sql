-- First touch per session.
SELECT dt, session_id, ts FROM {{classified_sessions}} AS c
