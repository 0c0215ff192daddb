-- Sessions caught by each channel rule, with the most frequent source as it was written.
WITH counted AS (
  SELECT rule, channel, ts.src AS source, count(*) AS n, sum(transactions) AS bought,
    sum(revenue::DECIMAL(38, 6)) AS earned
  FROM {{ruled_sessions}} AS r GROUP BY ALL
)
SELECT rule::INTEGER AS rule, channel, sum(n)::BIGINT AS sessions, sum(bought)::BIGINT AS transactions,
  round(sum(earned), 2)::DOUBLE AS revenue,
  first(source ORDER BY n DESC, source) FILTER (source IS NOT NULL) AS example_source
FROM counted GROUP BY rule, channel
