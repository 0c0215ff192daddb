-- Every measure and ratio per TV region for a period.
WITH s AS (
  SELECT tv_region,
    CAST(sum(sessions) AS BIGINT) AS sessions,
    CAST(sum(users) AS BIGINT) AS users,
    CAST(sum(new_users) AS BIGINT) AS new_users,
    CAST(sum(engaged_sessions) AS BIGINT) AS engaged_sessions,
    CAST(sum(transactions) AS BIGINT) AS transactions,
    CAST(round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
  FROM {{geo_daily}} AS g
  WHERE date BETWEEN {{start}} AND {{end}}
  GROUP BY tv_region
)
SELECT *,
  CASE WHEN sessions = 0 THEN NULL ELSE CAST(engaged_sessions AS DOUBLE) / sessions END AS engagement_rate,
  CASE WHEN sessions = 0 THEN NULL ELSE CAST(transactions AS DOUBLE) / sessions END AS conversion_rate,
  CASE WHEN transactions = 0 THEN NULL ELSE revenue / transactions END AS aov
FROM s
