-- Problems in the hand-edited lookup rows.
WITH m AS (SELECT region, city, replace(city, '"', '') AS clean, lat, lng FROM tv_region_map),
issues AS (
  SELECT region, city, 'quote' AS issue, CAST(NULL AS VARCHAR) AS other FROM m WHERE contains(city, '"')
  UNION ALL
  SELECT a.region, a.city, 'repeated_key', NULL FROM m a
  WHERE (SELECT count(*) FROM m b WHERE b.region = a.region AND b.clean = a.clean) > 1
  UNION ALL
  SELECT region, city, 'spaces', NULL FROM m
  WHERE regexp_matches(region, '^\s|\s$') OR regexp_matches(city, '^\s|\s$')
  UNION ALL
  SELECT a.region, a.city, 'shared_coordinates',
    (SELECT min(b.city) FROM m b WHERE b.lat = a.lat AND b.lng = a.lng AND b.city <> a.city)
  FROM m a WHERE EXISTS (SELECT 1 FROM m b WHERE b.lat = a.lat AND b.lng = a.lng AND b.city <> a.city)
  UNION ALL
  SELECT a.region, a.city, 'cross_nation',
    (SELECT min(b.region) FROM m b WHERE b.clean = a.clean AND b.region <> a.region)
  FROM m a WHERE EXISTS (SELECT 1 FROM m b WHERE b.clean = a.clean AND b.region <> a.region)
)
SELECT * FROM issues
