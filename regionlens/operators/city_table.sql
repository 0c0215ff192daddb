-- Searchable city table sorted by revenue, top k.
WITH s AS (
  SELECT region, city, tv_region,
    CAST(sum(sessions) AS BIGINT) AS sessions,
    CAST(sum(users) AS BIGINT) AS users,
    CAST(sum(new_users) AS BIGINT) AS new_users,
    CAST(sum(engaged_sessions) AS BIGINT) AS engaged_sessions,
    CAST(sum(transactions) AS BIGINT) AS transactions,
    CAST(round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
  FROM {{geo_daily}} AS x
  WHERE date BETWEEN {{start}} AND {{end}} AND tv_region <> 'Non-UK' AND city <> '(not set)'
    AND contains(lower(city), lower({{search}}))
  GROUP BY region, city, tv_region
),
m AS (
  SELECT *,
    CASE WHEN sessions = 0 THEN NULL ELSE CAST(engaged_sessions AS DOUBLE) / sessions END AS engagement_rate,
    CASE WHEN sessions = 0 THEN NULL ELSE CAST(transactions AS DOUBLE) / sessions END AS conversion_rate,
    CASE WHEN transactions = 0 THEN NULL ELSE revenue / transactions END AS aov
  FROM s
),
r AS (SELECT *, row_number() OVER (ORDER BY {{sort}} DESC NULLS LAST, region, city, tv_region) AS rn FROM m)
SELECT CAST(rn AS INTEGER) AS rank, region, city, tv_region, sessions, users, new_users, engaged_sessions,
  transactions, revenue, engagement_rate, conversion_rate, aov
FROM r WHERE rn <= {{k}}
