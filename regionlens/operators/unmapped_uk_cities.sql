-- UK places labelled 'UK - Other'.
SELECT region, city,
  CAST(count(session_id) AS BIGINT) AS sessions,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users,
  CAST(sum(transactions) AS BIGINT) AS transactions,
  CAST(round(sum(CAST(revenue AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue,
  min(dt) AS first_date, max(dt) AS last_date
FROM {{classified_sessions}} AS c
WHERE tv_region = 'UK - Other'
GROUP BY region, city
