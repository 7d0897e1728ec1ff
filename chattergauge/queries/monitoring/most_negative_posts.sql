-- uses: message_decode, latest_verdicts
WITH posts AS (
  SELECT keyword, (event_time AT TIME ZONE 'UTC')::DATE AS day, body,
         max(sentiment_score) AS sentiment_score, count(*) AS copies
  FROM message_decode JOIN latest_verdicts USING (record_partition, record_offset)
  WHERE keyword IS NOT NULL AND body IS NOT NULL AND lower(sentiment_label) = 'negative'
  GROUP BY ALL
)
SELECT keyword, day,
       (row_number() OVER (PARTITION BY keyword, day ORDER BY sentiment_score DESC, body))::INT
         AS post_rank,
       body, sentiment_score, copies
FROM posts
QUALIFY post_rank <= 3
