-- Exact distinct users and sessions per TV region and for the UK.
WITH c AS (SELECT * FROM {{classified_sessions}} AS x WHERE dt BETWEEN {{start}} AND {{end}}),
g AS (SELECT * FROM {{geo_daily}} AS y WHERE date BETWEEN {{start}} AND {{end}}),
labelled AS (
  SELECT tv_region AS label, user_pseudo_id, dt, session_id FROM c
  UNION ALL
  SELECT 'UK', user_pseudo_id, dt, session_id FROM c WHERE tv_region <> 'Non-UK'
),
summed AS (
  SELECT tv_region AS label, users FROM g
  UNION ALL
  SELECT 'UK', users FROM g WHERE tv_region <> 'Non-UK'
),
e AS (
  SELECT label, count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT CASE WHEN session_id IS NOT NULL THEN CAST(dt AS VARCHAR) || '|' || session_id END) AS sessions
  FROM labelled GROUP BY label
),
s AS (SELECT label, sum(users) AS summed_users FROM summed GROUP BY label)
SELECT e.label AS tv_region, CAST(e.users AS BIGINT) AS users, CAST(e.sessions AS BIGINT) AS sessions,
  CAST(coalesce(s.summed_users, 0) AS BIGINT) AS summed_users
FROM e LEFT JOIN s USING (label)
