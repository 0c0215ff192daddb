-- Visitors first seen between two dates, by the region and channel of their first session, and their next 90 days.
WITH s AS (
  SELECT *, CAST(substr(session_id, length(user_pseudo_id) + 2) AS BIGINT) AS number
  FROM {{classified_sessions}} AS c WHERE user_pseudo_id IS NOT NULL
),
won AS (
  SELECT user_pseudo_id, dt AS since, tv_region, channel FROM s
  QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY dt, number) = 1
),
visitors AS (
  SELECT w.user_pseudo_id, w.tv_region, w.channel, count(DISTINCT session_id) AS n, sum(transactions) AS t,
    sum(CAST(revenue AS DECIMAL(38, 6))) AS r
  FROM won w JOIN s ON s.user_pseudo_id = w.user_pseudo_id AND s.dt <= w.since + 90
  WHERE since BETWEEN {{start}} AND {{end}}
  GROUP BY ALL
)
SELECT tv_region, channel, count(*) AS visitors, count(CASE WHEN n > 1 THEN 1 END) AS returned,
  count(CASE WHEN t > 0 THEN 1 END) AS buyers, CAST(sum(t) AS BIGINT) AS transactions,
  CAST(round(sum(r), 2) AS DOUBLE) AS revenue, CAST(round(sum(r), 2) AS DOUBLE) / count(*) AS revenue_per_visitor
FROM visitors GROUP BY ALL
