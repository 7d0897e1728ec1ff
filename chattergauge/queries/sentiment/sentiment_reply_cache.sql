-- uses: sentiment_requests, sentiment_replies
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY snippet ORDER BY called_at, call_id) AS place
  FROM sentiment_requests LEFT JOIN sentiment_replies USING (record_partition, record_offset)
  WHERE NOT skipped
), marked AS (
  SELECT *, min(place) FILTER (outcome = 'ok') OVER (PARTITION BY snippet) AS first_ok FROM placed
)
SELECT snippet, count(DISTINCT (record_partition, record_offset)) AS records,
       count(call_id) AS calls,
       arg_max(sentiment_label, place) FILTER (outcome = 'ok') AS sentiment_label,
       arg_max(sentiment_score, place) FILTER (outcome = 'ok') AS sentiment_score,
       count(call_id) FILTER (place > first_ok) AS avoidable_calls
FROM marked
GROUP BY snippet
