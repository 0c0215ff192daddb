-- Daily rollup by date, country, region, city and TV region.
SELECT
  dt AS date, country, region, city, tv_region,
  CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
  CAST(sum(is_new_user) AS BIGINT) AS new_users,
  CAST(sum(engaged) AS BIGINT) AS engaged_sessions,
  CAST(sum(transactions) AS BIGINT) AS transactions,
  CAST(round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
FROM {{classified_sessions}} AS c
GROUP BY dt, country, region, city, tv_region
