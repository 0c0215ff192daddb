-- Per month, UK sessions and revenue that the lookup maps to a TV region.
WITH g AS (
  SELECT CAST(date_trunc('month', dt) AS DATE) AS month,
    count(session_id) AS uk_sessions,
    count(CASE WHEN tv_region <> 'UK - Other' THEN session_id END) AS mapped_sessions,
    coalesce(round(sum(CAST(revenue AS DECIMAL(38, 6))), 2), 0) AS uk_revenue,
    coalesce(round(sum(CASE WHEN tv_region <> 'UK - Other' THEN CAST(revenue AS DECIMAL(38, 6)) END), 2), 0) AS mapped_revenue
  FROM {{classified_sessions}} AS c
  WHERE tv_region <> 'Non-UK'
  GROUP BY 1
)
SELECT month, CAST(uk_sessions AS BIGINT) AS uk_sessions, CAST(mapped_sessions AS BIGINT) AS mapped_sessions,
  CASE WHEN uk_sessions = 0 THEN NULL ELSE CAST(mapped_sessions AS DOUBLE) / uk_sessions END AS session_share,
  CAST(uk_revenue AS DOUBLE) AS uk_revenue, CAST(mapped_revenue AS DOUBLE) AS mapped_revenue,
  CASE WHEN uk_revenue = 0 THEN NULL ELSE CAST(mapped_revenue AS DOUBLE) / CAST(uk_revenue AS DOUBLE) END AS revenue_share
FROM g
