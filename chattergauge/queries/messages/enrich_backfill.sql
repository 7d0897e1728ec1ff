-- uses: message_decode, sentiment_requests, latest_verdicts, topic_predict, message_keywords
SELECT record_partition, record_offset, event_time, text,
       if(skipped, 'neutral', coalesce(sentiment_label, 'neutral')) AS sentiment_label,
       if(skipped, 0, coalesce(sentiment_score, 0)) AS sentiment_score,
       category, keywords, keyword,
       CASE WHEN skipped THEN 'blank'
            WHEN call_id IS NOT NULL THEN 'ok'
            WHEN was_called THEN 'failed'
            ELSE 'unscored' END AS sentiment_status
FROM message_decode
JOIN sentiment_requests USING (record_partition, record_offset)
JOIN topic_predict USING (record_partition, record_offset)
JOIN message_keywords USING (record_partition, record_offset)
LEFT JOIN latest_verdicts USING (record_partition, record_offset)
LEFT JOIN (SELECT DISTINCT record_partition, record_offset, true AS was_called FROM scorer_calls)
  USING (record_partition, record_offset)
