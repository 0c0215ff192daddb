-- Weekly engagement rate by TV region.
WITH g AS (
  SELECT * FROM {{geo_daily}} AS x WHERE date BETWEEN {{start}} AND {{end}}
),
keys AS (SELECT DISTINCT tv_region AS key FROM g),
buckets AS (
  SELECT DISTINCT CAST(date_trunc('week', d) AS DATE) AS bucket
  FROM (SELECT unnest(generate_series({{start}}, {{end}}, INTERVAL 1 DAY)) AS d)
),
s AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS bucket, tv_region AS key,
         sum(engaged_sessions) AS e, sum(sessions) AS n
  FROM g GROUP BY 1, 2
)
SELECT b.bucket, k.key,
  CASE WHEN coalesce(s.n, 0) = 0 THEN NULL ELSE CAST(s.e AS DOUBLE) / s.n END AS value
FROM buckets b CROSS JOIN keys k LEFT JOIN s ON s.bucket = b.bucket AND s.key = k.key
