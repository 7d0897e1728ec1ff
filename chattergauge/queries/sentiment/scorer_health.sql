-- uses: sentiment_replies
WITH hourly AS (
  SELECT time_bucket(INTERVAL 1 HOUR, called_at) AS hour_start, count(*) AS calls,
         count(*) FILTER (outcome = 'http_error') AS http_errors,
         count(*) FILTER (outcome = 'bad_body') AS bad_bodies,
         list(latency_ms ORDER BY latency_ms) AS sorted, count(latency_ms) AS n
  FROM sentiment_replies
  GROUP BY hour_start
)
SELECT hour_start, calls, http_errors, bad_bodies,
       (http_errors + bad_bodies) / calls AS failure_rate,
       sorted[(n * 50 + 99) // 100] AS p50_ms, sorted[(n * 95 + 99) // 100] AS p95_ms,
       sorted[n] AS max_ms
FROM hourly
