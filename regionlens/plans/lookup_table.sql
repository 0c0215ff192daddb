-- The validated lookup: double quotes removed from city names.
SELECT region, replace(city, '"', '') AS city, tv_region, lat, lng FROM tv_region_map
