-- Test against expected during each flight.
WITH s AS (SELECT * FROM {{campaign_phase_sums}} AS x),
e AS (
  SELECT *, CASE WHEN c_baseline = 0 THEN NULL ELSE c_flight * t_baseline / c_baseline END AS expected FROM s
)
SELECT flight_id, t_baseline AS test_baseline, c_baseline AS control_baseline, t_flight AS test_flight,
  c_flight AS control_flight, expected, t_flight - expected AS incremental,
  CASE WHEN expected = 0 THEN NULL ELSE 100 * (t_flight - expected) / expected END AS uplift_pct
FROM e
