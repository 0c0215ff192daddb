-- Test and control sums per flight and phase.
SELECT flight_id,
  coalesce(sum(CASE WHEN cohort = 'test' AND phase = 'baseline' THEN value END), 0) AS t_baseline,
  coalesce(sum(CASE WHEN cohort = 'test' AND phase = 'flight' THEN value END), 0) AS t_flight,
  coalesce(sum(CASE WHEN cohort = 'test' AND phase = 'carryover' THEN value END), 0) AS t_carryover,
  coalesce(sum(CASE WHEN cohort = 'control' AND phase = 'baseline' THEN value END), 0) AS c_baseline,
  coalesce(sum(CASE WHEN cohort = 'control' AND phase = 'flight' THEN value END), 0) AS c_flight,
  coalesce(sum(CASE WHEN cohort = 'control' AND phase = 'carryover' THEN value END), 0) AS c_carryover
FROM {{flight_cohorts}} AS x
GROUP BY flight_id
