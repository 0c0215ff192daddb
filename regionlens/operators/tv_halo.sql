-- Weekly Direct plus Organic Search sessions per UK TV region, indexed to a base period.
WITH h AS (
  SELECT * FROM {{geo_channel_daily}} AS x
  WHERE channel IN ('Direct', 'Organic Search') AND tv_region <> 'Non-UK'
),
regions AS (
  SELECT tv_region,
    CAST(coalesce(sum(CASE WHEN date BETWEEN {{base_start}} AND {{base_end}} THEN sessions END), 0) AS DOUBLE)
      / (date_diff('day', {{base_start}}, {{base_end}}) + 1) AS base_mean
  FROM h
  WHERE date BETWEEN {{start}} AND {{end}} OR date BETWEEN {{base_start}} AND {{base_end}}
  GROUP BY tv_region
),
weeks AS (
  SELECT DISTINCT CAST(date_trunc('week', d) AS DATE) AS week
  FROM (SELECT unnest(generate_series({{start}}, {{end}}, INTERVAL 1 DAY)) AS d)
),
s AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week, tv_region, CAST(sum(sessions) AS DOUBLE) AS value
  FROM h WHERE date BETWEEN {{start}} AND {{end}} GROUP BY 1, 2
),
grid AS (
  SELECT w.week, r.tv_region, coalesce(s.value, 0) AS value,
    CAST(date_diff('day', greatest(w.week, {{start}}), least(CAST(w.week + INTERVAL 6 DAY AS DATE), {{end}})) + 1 AS INTEGER) AS days,
    r.base_mean
  FROM weeks w CROSS JOIN regions r LEFT JOIN s ON s.week = w.week AND s.tv_region = r.tv_region
)
SELECT week, tv_region, value, days, value / days AS daily_mean, base_mean,
  CASE WHEN base_mean = 0 THEN NULL ELSE 100 * (value / days) / base_mean END AS index
FROM grid
