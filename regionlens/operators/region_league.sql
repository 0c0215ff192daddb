-- UK TV regions ranked by revenue with household index and revenue share.
WITH g AS (
  SELECT tv_region,
    CAST(sum(sessions) AS BIGINT) AS sessions,
    CAST(sum(transactions) AS BIGINT) AS transactions,
    CAST(round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
  FROM {{geo_daily}} AS x
  WHERE date BETWEEN {{start}} AND {{end}} AND tv_region <> 'Non-UK'
  GROUP BY tv_region
),
j AS (SELECT g.*, h.households FROM g LEFT JOIN households h ON h.tv_region = g.tv_region),
b AS (
  SELECT 1000 * (sum(CASE WHEN households IS NOT NULL THEN revenue END) / sum(households)) AS base,
         sum(revenue) AS total
  FROM j
),
p AS (SELECT j.*, 1000 * revenue / households AS per_1k FROM j)
SELECT tv_region, sessions, transactions, revenue, households, per_1k,
  CASE WHEN base = 0 THEN NULL ELSE 100 * per_1k / base END AS index,
  CASE WHEN total = 0 THEN NULL ELSE revenue / total END AS share,
  CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank
FROM p, b
