-- Monthly UK revenue by nation beside the same month a year earlier.
WITH uk AS (
  SELECT date, region AS key, revenue FROM {{geo_daily}} AS x WHERE tv_region <> 'Non-UK'
),
cur AS (SELECT * FROM uk WHERE date BETWEEN {{start}} AND {{end}}),
keys AS (SELECT DISTINCT key FROM cur),
days AS (SELECT CAST(unnest(generate_series({{start}}, {{end}}, INTERVAL 1 DAY)) AS DATE) AS d),
buckets AS (
  SELECT CAST(date_trunc('month', d) AS DATE) AS bucket, count(*) AS n_days FROM days GROUP BY 1
),
s AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS bucket, key, round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS v
  FROM cur GROUP BY 1, 2
),
prior_days AS (
  -- whole months map to the whole prior month; partial months map day by day
  SELECT b.bucket, pd.p
  FROM buckets b, LATERAL (
    SELECT CAST(unnest(generate_series(CAST(b.bucket - INTERVAL 12 MONTH AS DATE),
                                       CAST(b.bucket - INTERVAL 11 MONTH AS DATE) - 1, INTERVAL 1 DAY)) AS DATE) AS p
  ) pd
  WHERE b.n_days = date_diff('day', b.bucket, CAST(b.bucket + INTERVAL 1 MONTH AS DATE))
  UNION ALL
  SELECT CAST(date_trunc('month', d) AS DATE) AS bucket, CAST(d - INTERVAL 12 MONTH AS DATE) AS p
  FROM days
  WHERE CAST(date_trunc('month', d) AS DATE) IN (
      SELECT bucket FROM buckets WHERE n_days <> date_diff('day', bucket, CAST(bucket + INTERVAL 1 MONTH AS DATE)))
    AND day(CAST(d - INTERVAL 12 MONTH AS DATE)) = day(d)
),
ps AS (
  SELECT pd.bucket, u.key, round(sum(CAST(u.revenue AS DECIMAL(38, 6))), 2) AS pv
  FROM prior_days pd JOIN uk u ON u.date = pd.p GROUP BY 1, 2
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
