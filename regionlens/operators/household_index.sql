-- Revenue per thousand TV households per UK TV region, indexed to UK = 100.
WITH g AS (
  SELECT tv_region, CAST(round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS value
  FROM {{geo_daily}} AS x
  WHERE date BETWEEN {{start}} AND {{end}} AND tv_region <> 'Non-UK'
  GROUP BY tv_region
),
j AS (SELECT g.*, h.households FROM g LEFT JOIN households h ON h.tv_region = g.tv_region),
b AS (SELECT 1000 * (sum(CASE WHEN households IS NOT NULL THEN value END) / sum(households)) AS base FROM j),
p AS (SELECT j.*, 1000 * value / households AS per_1k FROM j)
SELECT tv_region, value, households, per_1k, CASE WHEN base = 0 THEN NULL ELSE 100 * per_1k / base END AS index
FROM p, b
