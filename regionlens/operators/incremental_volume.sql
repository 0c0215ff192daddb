-- Actual minus expected per flight for the flight, the carryover and both.
WITH s AS (SELECT * FROM {{campaign_phase_sums}} AS x),
spans AS (
  SELECT flight_id, 'flight' AS span, t_flight AS actual, c_flight AS control, t_baseline, c_baseline FROM s
  UNION ALL
  SELECT flight_id, 'carryover', t_carryover, c_carryover, t_baseline, c_baseline FROM s
  UNION ALL
  SELECT flight_id, 'flight_and_carryover', t_flight + t_carryover, c_flight + c_carryover, t_baseline, c_baseline FROM s
),
e AS (SELECT *, CASE WHEN c_baseline = 0 THEN NULL ELSE control * t_baseline / c_baseline END AS expected FROM spans)
SELECT flight_id, span, actual, control, expected, actual - expected AS incremental,
  CASE WHEN expected = 0 THEN NULL ELSE 100 * (actual - expected) / expected END AS uplift_pct
FROM e
