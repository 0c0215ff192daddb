-- Flights the uplift analysis cannot use or should warn about.
WITH u AS (SELECT DISTINCT * FROM flights),
issues AS (
  SELECT flight_id, 'repeated' AS issue, CAST(NULL AS VARCHAR) AS detail
  FROM flights
  GROUP BY flight_id, start_date, end_date, test_regions, control_regions, baseline_days, carryover_days
  HAVING count(*) > 1
  UNION ALL
  SELECT flight_id, 'end_before_start', NULL FROM u WHERE end_date < start_date
  UNION ALL
  SELECT flight_id, 'empty_test', NULL FROM u WHERE len(test_regions) = 0
  UNION ALL
  SELECT flight_id, 'empty_control', NULL FROM u WHERE len(control_regions) = 0
  UNION ALL
  SELECT flight_id, 'in_both', r FROM (SELECT flight_id, unnest(test_regions) AS r, control_regions FROM u)
  WHERE list_contains(control_regions, r)
  UNION ALL
  SELECT flight_id, 'unknown_region', r FROM (
    SELECT flight_id, unnest(list_concat(test_regions, control_regions)) AS r FROM u)
  WHERE r NOT IN (SELECT tv_region FROM tv_region_map)
)
SELECT DISTINCT flight_id, issue, detail FROM issues
