-- Each flight's uplift in sessions against the same flight on every campaign-free start day.
WITH g AS (SELECT * FROM {{geo_daily}} AS x),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM g),
ok AS (
  SELECT DISTINCT flight_id, start_date, end_date, test_regions, control_regions,
    coalesce(baseline_days, 28) AS b, coalesce(carryover_days, 7) AS c
  FROM flights
  WHERE end_date >= start_date AND len(test_regions) > 0 AND len(control_regions) > 0
    AND len(list_intersect(test_regions, control_regions)) = 0
),
f AS (SELECT row_number() OVER () AS n, *, end_date - start_date AS extra FROM ok),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
busy AS (SELECT DISTINCT day FROM days JOIN f ON day BETWEEN start_date AND end_date),
moves AS (
  SELECT n, start_date AS s, TRUE AS own FROM f
  UNION ALL
  SELECT n, day, FALSE FROM f, days, span
  WHERE day - b::INT >= lo AND day + extra::INT <= hi
    AND NOT EXISTS (SELECT 1 FROM busy WHERE busy.day BETWEEN days.day AND days.day + f.extra::INT)
),
daily AS (SELECT date, tv_region, sum(sessions) AS v FROM g GROUP BY 1, 2),
series AS (
  SELECT n, date, sum(CASE WHEN list_contains(test_regions, tv_region) THEN v ELSE 0 END) AS t,
    sum(CASE WHEN list_contains(control_regions, tv_region) THEN v ELSE 0 END) AS c
  FROM f, daily GROUP BY 1, 2
),
sums AS (
  SELECT m.n, m.s, m.own,
    coalesce(sum(CASE WHEN date >= s THEN x.t END), 0)::DOUBLE AS t1, coalesce(sum(CASE WHEN date >= s THEN x.c END), 0)::DOUBLE AS c1,
    coalesce(sum(CASE WHEN date < s THEN x.t END), 0)::DOUBLE AS t0, coalesce(sum(CASE WHEN date < s THEN x.c END), 0)::DOUBLE AS c0
  FROM moves m JOIN f ON f.n = m.n LEFT JOIN series x ON x.n = m.n AND x.date BETWEEN m.s - f.b::INT AND m.s + f.extra::INT
  GROUP BY ALL
),
uplifts AS (
  SELECT n, own, round(100 * (t1 - c1 * t0 / nullif(c0, 0)) / nullif(c1 * t0 / nullif(c0, 0), 0), 6) AS u FROM sums
),
result AS (
  SELECT f.n, flight_id, start_date, end_date, any_value(o.u) AS uplift_pct, count(p.u) AS placebos,
    CASE WHEN any_value(o.u) IS NOT NULL THEN count(CASE WHEN abs(p.u) >= abs(o.u) THEN 1 END) END AS as_large
  FROM f JOIN uplifts o ON o.n = f.n AND o.own LEFT JOIN uplifts p ON p.n = f.n AND NOT p.own
  GROUP BY ALL
)
SELECT flight_id, start_date, end_date, uplift_pct, placebos, as_large, (1 + as_large) / (1 + placebos) AS p_value FROM result
