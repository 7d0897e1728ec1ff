-- uses: topic_predict, lexicon_sentiment
SELECT category, sentiment_label,
       (row_number() OVER (PARTITION BY category, sentiment_label
                           ORDER BY sha256(record_partition || ':' || record_offset)))::INT
         AS sample_rank,
       record_partition, record_offset, text
FROM message_decode
JOIN topic_predict USING (record_partition, record_offset)
JOIN lexicon_sentiment USING (record_partition, record_offset)
QUALIFY sample_rank <= 10
