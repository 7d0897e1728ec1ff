-- uses: sentiment_requests, sentiment_replies
SELECT record_partition, record_offset, count(call_id) OVER calls AS attempts,
       called_at AS last_called_at, outcome AS last_outcome, http_status AS last_status, snippet
FROM sentiment_requests
LEFT JOIN sentiment_replies USING (record_partition, record_offset)
LEFT JOIN (SELECT DISTINCT call_id, http_status FROM scorer_calls) USING (call_id)
WHERE NOT skipped
WINDOW calls AS (PARTITION BY record_partition, record_offset)
QUALIFY count(*) FILTER (outcome = 'ok') OVER calls = 0
    AND row_number() OVER (calls ORDER BY called_at DESC, call_id DESC) = 1
