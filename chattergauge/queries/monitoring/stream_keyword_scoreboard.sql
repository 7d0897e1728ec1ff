-- uses: keyed_messages
SELECT keyword, count(*) OVER same AS records,
       count(*) FILTER (sentiment_label = 'positive') OVER same AS positive,
       count(*) FILTER (sentiment_label = 'negative') OVER same AS negative,
       event_time AS last_time, text AS last_text, sentiment_label AS last_label
FROM keyed_messages
WINDOW same AS (PARTITION BY keyword)
QUALIFY row_number() OVER (same ORDER BY (event_time, record_partition, record_offset) DESC) = 1
