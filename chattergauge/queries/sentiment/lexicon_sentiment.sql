-- uses: sentiment_requests
WITH words AS (
  SELECT record_partition, record_offset,
         unnest(regexp_extract_all(lower(replace(snippet, 'İ', 'i ')), '\w+')) AS term
  FROM sentiment_requests
)
SELECT record_partition, record_offset,
       (count(*) FILTER (polarity > 0))::INT AS positive_hits,
       (count(*) FILTER (polarity < 0))::INT AS negative_hits,
       CASE sign(positive_hits - negative_hits)
         WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS sentiment_label,
       abs(positive_hits - negative_hits) / greatest(positive_hits + negative_hits, 1)
         AS sentiment_score
FROM message_log
LEFT JOIN words USING (record_partition, record_offset)
LEFT JOIN sentiment_lexicon USING (term)
GROUP BY record_partition, record_offset
