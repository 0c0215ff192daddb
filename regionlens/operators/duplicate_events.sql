-- Exact repeated rows per delivery shard.
WITH d AS (
  SELECT shard, count(*) AS n FROM web_events
  GROUP BY event_date, event_timestamp, event_name, user_pseudo_id, event_params, geo, ecommerce,
           collected_traffic_source, shard
)
SELECT shard, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies
FROM d GROUP BY shard
