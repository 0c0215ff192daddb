-- Daily rollup by date, TV region and channel.
SELECT
  dt AS date, tv_region, channel,
  CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
  CAST(sum(engaged) AS BIGINT) AS engaged_sessions,
  CAST(sum(transactions) AS BIGINT) AS transactions,
  CAST(round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
FROM {{classified_sessions}} AS c
GROUP BY dt, tv_region, channel
