-- Weekly transactions by TV region with on-air flags from campaign flights.
WITH g AS (SELECT * FROM {{geo_daily}} AS x WHERE date BETWEEN {{start}} AND {{end}}),
keys AS (SELECT DISTINCT tv_region AS key FROM g),
buckets AS (
  SELECT DISTINCT CAST(date_trunc('week', d) AS DATE) AS bucket
  FROM (SELECT unnest(generate_series({{start}}, {{end}}, INTERVAL 1 DAY)) AS d)
),
s AS (SELECT CAST(date_trunc('week', date) AS DATE) AS bucket, tv_region AS key, sum(transactions) AS v FROM g GROUP BY 1, 2),
series AS (
  SELECT b.bucket, k.key, CAST(coalesce(s.v, 0) AS DOUBLE) AS value
  FROM buckets b CROSS JOIN keys k LEFT JOIN s ON s.bucket = b.bucket AND s.key = k.key
)
SELECT bucket, key, value,
  EXISTS (
    SELECT 1 FROM flights f
    WHERE f.start_date <= f.end_date
      AND f.start_date <= least(CAST(series.bucket + INTERVAL 6 DAY AS DATE), {{end}})
      AND f.end_date >= greatest(series.bucket, {{start}})
      AND list_contains(f.test_regions, series.key)
  ) AS on_air
FROM series
