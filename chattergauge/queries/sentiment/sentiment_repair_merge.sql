-- uses: sentiment_replies
WITH placed AS (
  SELECT *, row_number() OVER (
              PARTITION BY record_partition, record_offset ORDER BY called_at, call_id) AS place
  FROM sentiment_replies
), chosen AS (
  SELECT * FROM placed
  QUALIFY 1 = row_number() OVER (
    PARTITION BY record_partition, record_offset ORDER BY outcome <> 'ok', place)
)
SELECT record_partition, record_offset, call_id, coalesce(outcome, 'unscored') AS outcome,
       coalesce(sentiment_label, 'neutral') AS sentiment_label,
       coalesce(sentiment_score, 0) AS sentiment_score,
       coalesce(place > 1, false) AS repaired
FROM message_log LEFT JOIN chosen USING (record_partition, record_offset)
