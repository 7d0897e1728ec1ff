-- uses: scored_mentions, topic_predict
WITH facts AS (
  SELECT keyword AS k, coalesce(platform, 'OTHER') AS p, category AS c, sentiment_label
  FROM scored_mentions JOIN topic_predict USING (record_partition, record_offset)
)
SELECT grouping(k, p, c)::INT AS level, coalesce(k, '*') AS keyword, coalesce(p, '*') AS platform,
       coalesce(c, '*') AS category, count(*) AS mentions,
       count(*) FILTER (sentiment_label = 'positive') AS positive,
       count(*) FILTER (sentiment_label = 'negative') AS negative,
       (positive - negative) / mentions AS net_sentiment
FROM facts
GROUP BY CUBE (k, p, c)
HAVING count(*) > 0
