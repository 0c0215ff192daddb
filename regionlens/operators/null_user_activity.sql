-- Per day, sessioned events without a device id.
WITH e AS (SELECT * FROM {{flatten_events}} AS f WHERE sid IS NOT NULL),
g AS (
  SELECT dt,
    count(*) FILTER (WHERE user_pseudo_id IS NULL) AS events,
    count(DISTINCT CASE WHEN user_pseudo_id IS NULL THEN sid END) AS distinct_sids,
    count(*) FILTER (WHERE user_pseudo_id IS NULL AND event_name = 'purchase') AS transactions,
    coalesce(round(sum(CASE WHEN user_pseudo_id IS NULL AND event_name = 'purchase' THEN CAST(purchase_revenue AS DECIMAL(38, 6)) END), 2), 0) AS revenue,
    coalesce(round(sum(CASE WHEN event_name = 'purchase' THEN CAST(purchase_revenue AS DECIMAL(38, 6)) END), 2), 0) AS all_revenue
  FROM e GROUP BY dt
)
SELECT dt, CAST(events AS BIGINT) AS events, CAST(distinct_sids AS BIGINT) AS distinct_sids,
  CAST(transactions AS BIGINT) AS transactions, CAST(revenue AS DOUBLE) AS revenue,
  CASE WHEN all_revenue = 0 THEN NULL ELSE CAST(revenue AS DOUBLE) / CAST(all_revenue AS DOUBLE) END AS share_of_revenue
FROM g WHERE events > 0
