-- Raw events the rollups drop or read oddly, counted per reason.
WITH e AS (
  SELECT
    len(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) = 0
      OR event_params IS NULL AS no_session_id,
    user_pseudo_id IS NULL AS no_user,
    geo IS NULL AS no_geo,
    event_name = 'purchase' AND ecommerce.purchase_revenue IS NULL AS purchase_no_revenue,
    ecommerce.purchase_revenue IS NOT NULL AND event_name <> 'purchase' AS revenue_not_purchase,
    lower(event_name) IN ('purchase', 'first_visit') AND event_name NOT IN ('purchase', 'first_visit') AS name_case,
    coalesce(len(list_distinct(list_transform(event_params, lambda p: p.key))) < len(list_transform(event_params, lambda p: p.key)), false) AS repeated_param
  FROM web_events
)
SELECT 'no_session_id' AS reason, CAST(count(*) FILTER (WHERE no_session_id) AS BIGINT) AS rows FROM e
UNION ALL SELECT 'no_user', CAST(count(*) FILTER (WHERE no_user) AS BIGINT) FROM e
UNION ALL SELECT 'no_geo', CAST(count(*) FILTER (WHERE no_geo) AS BIGINT) FROM e
UNION ALL SELECT 'purchase_no_revenue', CAST(count(*) FILTER (WHERE purchase_no_revenue) AS BIGINT) FROM e
UNION ALL SELECT 'revenue_not_purchase', CAST(count(*) FILTER (WHERE revenue_not_purchase) AS BIGINT) FROM e
UNION ALL SELECT 'name_case', CAST(count(*) FILTER (WHERE name_case) AS BIGINT) FROM e
UNION ALL SELECT 'repeated_param', CAST(count(*) FILTER (WHERE repeated_param) AS BIGINT) FROM e
