-- uses: message_decode, lexicon_sentiment, latest_verdicts
WITH pairs AS (
  SELECT coalesce(platform, 'OTHER') AS platform, lower(remote.sentiment_label) AS remote_label,
         words.sentiment_label AS lexicon_label, remote.sentiment_score
  FROM message_decode
  JOIN latest_verdicts AS remote USING (record_partition, record_offset)
  JOIN lexicon_sentiment AS words USING (record_partition, record_offset)
)
SELECT platform, remote_label, lexicon_label, count(*) AS records,
       records / sum(records) OVER (PARTITION BY platform, remote_label) AS share,
       avg(sentiment_score) AS mean_remote_score
FROM pairs
GROUP BY platform, remote_label, lexicon_label
