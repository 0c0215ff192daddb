-- Weekly sessions per channel within each TV region, with shares.
WITH w AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week, tv_region, channel, CAST(sum(sessions) AS DOUBLE) AS value
  FROM {{geo_channel_daily}} AS x
  WHERE date BETWEEN {{start}} AND {{end}}
  GROUP BY 1, 2, 3
)
SELECT week, tv_region, channel, value,
  CASE WHEN sum(value) OVER (PARTITION BY week, tv_region) = 0 THEN NULL
       ELSE value / sum(value) OVER (PARTITION BY week, tv_region) END AS share
FROM w
