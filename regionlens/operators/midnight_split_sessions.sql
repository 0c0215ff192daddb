-- Session ids counted on more than one date.
SELECT session_id, min(dt) AS first_dt, max(dt) AS last_dt, CAST(count(*) AS BIGINT) AS n_dates,
       count(DISTINCT channel) > 1 AS channels_differ
FROM {{classified_sessions}} AS c
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING count(*) > 1
