-- The leading UK cities by conversion rate.
WITH c AS (
  SELECT region, city, sum(sessions) AS sessions, sum(transactions) AS transactions
  FROM {{geo_daily}} AS x
  WHERE date BETWEEN {{start}} AND {{end}} AND tv_region <> 'Non-UK' AND city <> '(not set)'
  GROUP BY region, city
),
v AS (
  SELECT region, city, CASE WHEN sessions = 0 THEN NULL ELSE CAST(transactions AS DOUBLE) / sessions END AS value FROM c
),
r AS (SELECT *, row_number() OVER (ORDER BY value DESC NULLS LAST, region, city) AS rn FROM v)
SELECT CAST(rn AS INTEGER) AS rank, region, city, value FROM r WHERE rn <= {{k}}
