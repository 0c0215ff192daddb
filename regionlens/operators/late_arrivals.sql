-- Rows and purchase revenue by delivery delay in days.
WITH e AS (
  SELECT
    CAST(date_diff('day', CAST(strptime(event_date, '%Y%m%d') AS DATE), CAST(strptime(shard, '%Y%m%d') AS DATE)) AS INTEGER) AS lag_days,
    event_name, ecommerce.purchase_revenue AS rev
  FROM web_events
),
g AS (
  SELECT lag_days, count(*) AS rows,
    count(*) FILTER (WHERE event_name = 'purchase') AS purchases,
    coalesce(round(sum(CASE WHEN event_name = 'purchase' THEN CAST(rev AS DECIMAL(38, 6)) END), 2), 0) AS revenue
  FROM e GROUP BY lag_days
)
SELECT lag_days, CAST(rows AS BIGINT) AS rows, CAST(purchases AS BIGINT) AS purchases,
  CAST(revenue AS DOUBLE) AS revenue,
  CAST(rows AS DOUBLE) / sum(rows) OVER () AS share,
  lag_days > 4 AS beyond_window
FROM g
