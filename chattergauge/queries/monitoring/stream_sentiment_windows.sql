-- uses: keyed_messages
SELECT keyword,
       time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start,
       count(*) AS records,
       count(*) FILTER (sentiment_label = 'positive') AS positive,
       count(*) FILTER (sentiment_label = 'negative') AS negative,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral,
       (positive - negative) / records AS net_sentiment
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM keyed_messages)
GROUP BY keyword, window_start
