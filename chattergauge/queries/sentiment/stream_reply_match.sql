-- uses: sentiment_replies
WITH answers AS (
  SELECT sentiment_replies.*, epoch_us(called_at) - epoch_us(record_time) AS waited
  FROM sentiment_replies JOIN message_log USING (record_partition, record_offset)
  WHERE outcome = 'ok' AND waited BETWEEN 0 AND 600000000
  QUALIFY 1 = row_number() OVER (
    PARTITION BY record_partition, record_offset ORDER BY called_at, call_id)
)
SELECT record_partition, record_offset, call_id IS NOT NULL AS answered, call_id,
       sentiment_label, sentiment_score, waited // 1000 AS wait_ms
FROM message_log LEFT JOIN answers USING (record_partition, record_offset)
