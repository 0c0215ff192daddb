-- Map points plus store markers.
SELECT 'city' AS kind, CAST(NULL AS VARCHAR) AS name, region, city, tv_region, lat, lng, value
FROM {{map_points}} AS p
UNION ALL
SELECT 'store' AS kind, name, NULL, NULL, NULL, lat, lng, CAST(NULL AS DOUBLE)
FROM stores WHERE lat IS NOT NULL AND lng IS NOT NULL
