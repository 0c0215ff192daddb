-- UK cities with the largest gains and falls in sessions between two periods.
WITH c AS (
  SELECT region, city,
    CAST(coalesce(sum(CASE WHEN date BETWEEN {{start}} AND {{end}} THEN sessions END), 0) AS DOUBLE) AS current,
    CAST(coalesce(sum(CASE WHEN date BETWEEN {{cmp_start}} AND {{cmp_end}} THEN sessions END), 0) AS DOUBLE) AS previous
  FROM {{geo_daily}} AS x
  WHERE tv_region <> 'Non-UK' AND city <> '(not set)'
    AND (date BETWEEN {{start}} AND {{end}} OR date BETWEEN {{cmp_start}} AND {{cmp_end}})
  GROUP BY region, city
),
d AS (SELECT *, current - previous AS change FROM c),
g AS (SELECT 'gain' AS direction, row_number() OVER (ORDER BY change DESC, region, city) AS rn, * FROM d WHERE change > 0),
f AS (SELECT 'fall' AS direction, row_number() OVER (ORDER BY change ASC, region, city) AS rn, * FROM d WHERE change < 0)
SELECT direction, CAST(rn AS INTEGER) AS rank, region, city, current, previous, change FROM g WHERE rn <= {{k}}
UNION ALL
SELECT direction, CAST(rn AS INTEGER) AS rank, region, city, current, previous, change FROM f WHERE rn <= {{k}}
