-- Daily counts against the median of the same weekday up to four weeks away.
WITH g AS (SELECT * FROM {{geo_daily}} AS x),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM g),
long AS (
  SELECT date, tv_region, m.measure, m.value FROM (
    SELECT date, tv_region, unnest([
      {'measure': 'sessions', 'value': sessions}, {'measure': 'new_users', 'value': new_users},
      {'measure': 'engaged_sessions', 'value': engaged_sessions}, {'measure': 'transactions', 'value': transactions}]) AS m
    FROM g WHERE tv_region <> 'Non-UK')
),
stacked AS (SELECT * FROM long UNION ALL SELECT date, 'UK', measure, value FROM long),
keys AS (SELECT DISTINCT tv_region, measure FROM stacked),
v AS (
  SELECT d.date, k.tv_region, k.measure, CAST(coalesce(sum(b.value), 0) AS BIGINT) AS value
  FROM days d CROSS JOIN keys k
  LEFT JOIN stacked b ON b.date = d.date AND b.tv_region = k.tv_region AND b.measure = k.measure
  GROUP BY ALL
),
near AS (
  SELECT a.*, b.value AS other, median(b.value) OVER (PARTITION BY a.date, a.tv_region, a.measure) AS expected
  FROM v a LEFT JOIN v b ON b.tv_region = a.tv_region AND b.measure = a.measure
    AND abs(b.date - a.date) IN (7, 14, 21, 28)
),
scored AS (
  SELECT date, tv_region, measure, value, expected,
    (value - expected) / greatest(1.4826 * median(abs(other - expected)), sqrt(expected), 1) AS score
  FROM near GROUP BY date, tv_region, measure, value, expected
)
SELECT *, coalesce(abs(score) >= 5, FALSE) AS odd FROM scored
