-- Test against expected in the days after each flight.
WITH s AS (SELECT * FROM {{campaign_phase_sums}} AS x),
e AS (
  SELECT *, CASE WHEN c_baseline = 0 THEN NULL ELSE c_carryover * t_baseline / c_baseline END AS expected FROM s
)
SELECT flight_id, t_baseline AS test_baseline, c_baseline AS control_baseline, t_carryover AS test_carryover,
  c_carryover AS control_carryover, expected, t_carryover - expected AS incremental,
  CASE WHEN expected = 0 THEN NULL ELSE 100 * (t_carryover - expected) / expected END AS uplift_pct
FROM e
