-- Each cohort's daily value indexed to its baseline daily mean.
WITH c AS (SELECT * FROM {{flight_cohorts}} AS x),
m AS (
  SELECT flight_id, cohort, avg(CASE WHEN phase = 'baseline' THEN value END) AS base_mean
  FROM c GROUP BY 1, 2
)
SELECT c.*, m.base_mean,
  CASE WHEN m.base_mean = 0 THEN NULL ELSE 100 * c.value / m.base_mean END AS index
FROM c JOIN m USING (flight_id, cohort)
