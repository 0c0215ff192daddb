-- Sessions per mapped UK city with TV region and coordinates.
WITH c AS (
  SELECT region, city, CAST(sum(sessions) AS DOUBLE) AS value
  FROM {{geo_daily}} AS x
  WHERE date BETWEEN {{start}} AND {{end}} AND country = 'United Kingdom'
  GROUP BY region, city
),
l AS (SELECT region, replace(city, '"', '') AS city, tv_region, lat, lng FROM tv_region_map)
SELECT l.region, l.city, l.tv_region, l.lat, l.lng, c.value
FROM c JOIN l ON l.region = c.region AND l.city = c.city
