-- One row of UK totals and ratios for a period.
WITH s AS (
  SELECT
    CAST(coalesce(sum(sessions), 0) AS BIGINT) AS sessions,
    CAST(coalesce(sum(users), 0) AS BIGINT) AS users,
    CAST(coalesce(sum(new_users), 0) AS BIGINT) AS new_users,
    CAST(coalesce(sum(engaged_sessions), 0) AS BIGINT) AS engaged_sessions,
    CAST(coalesce(sum(transactions), 0) AS BIGINT) AS transactions,
    CAST(coalesce(round(sum(CAST(revenue AS DECIMAL(38, 6))), 2), 0) AS DOUBLE) AS revenue
  FROM {{geo_daily}} AS g
  WHERE date BETWEEN {{start}} AND {{end}} AND tv_region <> 'Non-UK'
)
SELECT *,
  CASE WHEN sessions = 0 THEN NULL ELSE CAST(engaged_sessions AS DOUBLE) / sessions END AS engagement_rate,
  CASE WHEN sessions = 0 THEN NULL ELSE CAST(transactions AS DOUBLE) / sessions END AS conversion_rate,
  CASE WHEN transactions = 0 THEN NULL ELSE revenue / transactions END AS aov
FROM s
