-- uses: message_decode, lexicon_sentiment, topic_predict, message_keywords
SELECT record_partition, record_offset,
       sha256(concat_ws(':', topic, record_partition, record_offset)) AS id,
       event_time, text, sentiment_label, sentiment_score, category, keywords, keyword
FROM message_log
JOIN message_decode USING (record_partition, record_offset)
JOIN lexicon_sentiment USING (record_partition, record_offset)
JOIN topic_predict USING (record_partition, record_offset)
JOIN message_keywords USING (record_partition, record_offset)
