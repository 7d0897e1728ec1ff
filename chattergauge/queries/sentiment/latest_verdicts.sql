-- uses: sentiment_replies
-- Each record's last successful call.
SELECT * FROM sentiment_replies
WHERE outcome = 'ok'
QUALIFY 1 = row_number() OVER (
  PARTITION BY record_partition, record_offset ORDER BY called_at DESC, call_id DESC)
