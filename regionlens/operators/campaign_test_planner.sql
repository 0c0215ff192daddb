-- Per TV region and campaign length, the uplift in sessions that 95 % of campaign-free trials do not exceed.
WITH g AS (SELECT * FROM {{geo_daily}} AS x),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM g),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
busy AS (
  SELECT DISTINCT day FROM days JOIN flights ON day BETWEEN start_date AND end_date
  WHERE len(test_regions) > 0 AND len(control_regions) > 0 AND len(list_intersect(test_regions, control_regions)) = 0
),
lengths AS (SELECT unnest([2, 4, 8]) AS weeks),
starts AS (
  SELECT weeks, day AS s FROM lengths, days, span
  WHERE day - 28 >= lo AND day + 7 * weeks - 1 <= hi
    AND NOT EXISTS (SELECT 1 FROM busy WHERE busy.day BETWEEN days.day - 28 AND days.day + 7 * weeks - 1)
),
daily AS (SELECT date, tv_region, sum(sessions) AS v FROM g WHERE tv_region NOT IN ('Non-UK', 'UK - Other') GROUP BY ALL),
regions AS (SELECT DISTINCT tv_region AS region FROM daily),
sums AS (
  SELECT region, weeks, s,
    coalesce(sum(v) FILTER (tv_region = region AND date >= s), 0)::DOUBLE AS t1,
    coalesce(sum(v) FILTER (tv_region <> region AND date >= s), 0)::DOUBLE AS c1,
    coalesce(sum(v) FILTER (tv_region = region AND date < s), 0)::DOUBLE AS t0,
    coalesce(sum(v) FILTER (tv_region <> region AND date < s), 0)::DOUBLE AS c0
  FROM regions, starts LEFT JOIN daily ON date BETWEEN s - 28 AND s + 7 * weeks - 1
  GROUP BY ALL
),
trials AS (
  SELECT region, weeks, abs(100 * (t1 - c1 * t0 / nullif(c0, 0)) / nullif(c1 * t0 / nullif(c0, 0), 0)) AS u FROM sums
),
ranked AS (
  SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY region, weeks) AS total
  FROM trials WHERE u IS NOT NULL WINDOW w AS (PARTITION BY region, weeks ORDER BY u)
)
SELECT region AS tv_region, l.weeks, coalesce(max(total), 0) AS trials,
  round(min(u) FILTER (100 * n >= 95 * total), 6) AS detectable_pct
FROM regions CROSS JOIN lengths l LEFT JOIN ranked r USING (region, weeks) GROUP BY ALL
