-- TV region per session.
SELECT dt, session_id, country, region, city, tv_region FROM {{classified_sessions}} AS c
