-- uses: sentiment_retry_queue, sentiment_reply_cache
SELECT snippet, count(*) AS waiting, min(record_time) AS waiting_since,
       if(sentiment_label IS NULL, 'call', 'reuse') AS action, sentiment_label, sentiment_score
FROM sentiment_retry_queue
JOIN message_log USING (record_partition, record_offset)
JOIN sentiment_reply_cache USING (snippet)
GROUP BY ALL
