-- Weekly sessions by TV region beside the preceding period of equal length.
WITH g AS (SELECT * FROM {{geo_daily}} AS x),
cur AS (SELECT * FROM g WHERE date BETWEEN {{start}} AND {{end}}),
len AS (SELECT date_diff('day', {{start}}, {{end}}) + 1 AS l),
keys AS (SELECT DISTINCT tv_region AS key FROM cur),
buckets AS (
  SELECT DISTINCT CAST(date_trunc('week', d) AS DATE) AS bucket
  FROM (SELECT unnest(generate_series({{start}}, {{end}}, INTERVAL 1 DAY)) AS d)
),
s AS (SELECT CAST(date_trunc('week', date) AS DATE) AS bucket, tv_region AS key, sum(sessions) AS v FROM cur GROUP BY 1, 2),
ps AS (
  SELECT CAST(date_trunc('week', CAST(date + l * INTERVAL 1 DAY AS DATE)) AS DATE) AS bucket, tv_region AS key,
         sum(sessions) AS pv
  FROM g, len
  WHERE date BETWEEN CAST({{start}} - l * INTERVAL 1 DAY AS DATE) AND CAST({{start}} - INTERVAL 1 DAY AS DATE)
  GROUP BY 1, 2
),
grid AS (
  SELECT b.bucket, k.key, CAST(coalesce(s.v, 0) AS DOUBLE) AS value, CAST(coalesce(ps.pv, 0) AS DOUBLE) AS prior_value
  FROM buckets b CROSS JOIN keys k
  LEFT JOIN s ON s.bucket = b.bucket AND s.key = k.key
  LEFT JOIN ps ON ps.bucket = b.bucket AND ps.key = k.key
)
SELECT bucket, key, value, prior_value,
  CASE WHEN prior_value = 0 THEN NULL ELSE 100 * (value - prior_value) / prior_value END AS pct_change
FROM grid
