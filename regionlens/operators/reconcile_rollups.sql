-- The two rollups side by side per date and TV region.
WITH g AS (
  SELECT date, tv_region, sum(sessions) AS s, sum(engaged_sessions) AS e, sum(transactions) AS t,
    round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS r, count(*) AS n
  FROM {{geo_daily}} AS x GROUP BY 1, 2
),
c AS (
  SELECT date, tv_region, sum(sessions) AS s, sum(engaged_sessions) AS e, sum(transactions) AS t,
    round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS r, count(*) AS n
  FROM {{geo_channel_daily}} AS y GROUP BY 1, 2
),
j AS (
  SELECT coalesce(g.date, c.date) AS date, coalesce(g.tv_region, c.tv_region) AS tv_region,
    CAST(coalesce(g.s, 0) AS BIGINT) AS geo_sessions, CAST(coalesce(c.s, 0) AS BIGINT) AS channel_sessions,
    CAST(coalesce(g.e, 0) AS BIGINT) AS geo_engaged, CAST(coalesce(c.e, 0) AS BIGINT) AS channel_engaged,
    CAST(coalesce(g.t, 0) AS BIGINT) AS geo_transactions, CAST(coalesce(c.t, 0) AS BIGINT) AS channel_transactions,
    CAST(coalesce(g.r, 0) AS DOUBLE) AS geo_revenue, CAST(coalesce(c.r, 0) AS DOUBLE) AS channel_revenue,
    greatest(coalesce(g.n, 0), coalesce(c.n, 0)) AS n
  FROM g FULL OUTER JOIN c ON g.date = c.date AND g.tv_region = c.tv_region
)
SELECT date, tv_region, geo_sessions, channel_sessions, geo_engaged, channel_engaged, geo_transactions,
  channel_transactions, geo_revenue, channel_revenue,
  geo_sessions = channel_sessions AND geo_engaged = channel_engaged AND geo_transactions = channel_transactions
    AND abs(geo_revenue - channel_revenue) <= 0.005 * n + 1e-9 AS ok
FROM j
