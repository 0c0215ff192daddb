-- Change of the UK conversion rate split by channel into mix and rate.
WITH s AS (
  SELECT channel AS segment,
    sum(CASE WHEN date BETWEEN {{start}} AND {{end}} THEN transactions ELSE 0 END)::DOUBLE AS n1,
    sum(CASE WHEN date BETWEEN {{start}} AND {{end}} THEN sessions ELSE 0 END)::DOUBLE AS d1,
    sum(CASE WHEN date BETWEEN {{cmp_start}} AND {{cmp_end}} THEN transactions ELSE 0 END)::DOUBLE AS n0,
    sum(CASE WHEN date BETWEEN {{cmp_start}} AND {{cmp_end}} THEN sessions ELSE 0 END)::DOUBLE AS d0
  FROM {{geo_channel_daily}} AS x
  WHERE tv_region <> 'Non-UK' AND (date BETWEEN {{start}} AND {{end}} OR date BETWEEN {{cmp_start}} AND {{cmp_end}})
  GROUP BY channel
),
t AS (
  SELECT *, nullif(sum(d1) OVER (), 0) AS all1, nullif(sum(d0) OVER (), 0) AS all0, sum(n1) OVER () AS sum1, sum(n0) OVER () AS sum0 FROM s
),
e AS (
  SELECT *, CASE WHEN all1 IS NULL OR all0 IS NULL THEN NULL WHEN d1 = 0 OR d0 = 0 THEN 0
    ELSE (d1 / all1 + d0 / all0) / 2 * (n1 / d1 - n0 / d0) END AS rate_effect
  FROM t
)
SELECT segment, d0 / all0 AS previous_share, d1 / all1 AS share, n0 / nullif(d0, 0) AS previous_rate, n1 / nullif(d1, 0) AS rate,
  round(n1 / all1 - n0 / all0 - (d1 / all1 - d0 / all0) * (sum1 / all1 + sum0 / all0) / 2 - rate_effect, 9) AS mix_effect,
  round(rate_effect, 9) AS rate_effect
FROM e
