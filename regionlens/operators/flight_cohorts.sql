-- Daily test and control sessions per usable flight, tagged by phase.
WITH g AS (SELECT * FROM {{geo_daily}} AS x),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM g),
f AS (
  SELECT DISTINCT flight_id, start_date, end_date, test_regions, control_regions,
    coalesce(baseline_days, 28) AS baseline_days, coalesce(carryover_days, 7) AS carryover_days
  FROM flights
),
ok AS (
  SELECT * FROM f
  WHERE end_date >= start_date AND len(test_regions) > 0 AND len(control_regions) > 0
    AND len(list_intersect(test_regions, control_regions)) = 0
),
days AS (
  SELECT ok.*, CAST(unnest(generate_series(
      greatest(CAST(start_date - baseline_days * INTERVAL 1 DAY AS DATE), span.lo),
      least(CAST(end_date + carryover_days * INTERVAL 1 DAY AS DATE), span.hi), INTERVAL 1 DAY)) AS DATE) AS date
  FROM ok, span
),
cohorts AS (
  SELECT flight_id, date, start_date, end_date, 'test' AS cohort, list_distinct(test_regions) AS regions FROM days
  UNION ALL
  SELECT flight_id, date, start_date, end_date, 'control' AS cohort, list_distinct(control_regions) AS regions FROM days
),
daily AS (SELECT date, tv_region, sum(sessions) AS v FROM g GROUP BY 1, 2)
SELECT c.flight_id, c.cohort, c.date,
  CASE WHEN c.date < c.start_date THEN 'baseline' WHEN c.date <= c.end_date THEN 'flight' ELSE 'carryover' END AS phase,
  CAST(coalesce((SELECT sum(d.v) FROM daily d WHERE d.date = c.date AND list_contains(c.regions, d.tv_region)), 0) AS DOUBLE) AS value
FROM cohorts c
