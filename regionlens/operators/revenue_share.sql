-- Each UK TV region's fraction of UK revenue.
WITH g AS (
  SELECT tv_region, CAST(round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
  FROM {{geo_daily}} AS x
  WHERE date BETWEEN {{start}} AND {{end}} AND tv_region <> 'Non-UK'
  GROUP BY tv_region
)
SELECT tv_region, revenue, CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE revenue / sum(revenue) OVER () END AS share
FROM g
