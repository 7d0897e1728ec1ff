-- uses: scored_mentions
WITH calendar AS (
  SELECT keyword, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM scored_mentions
  GROUP BY keyword
)
SELECT keyword, day, count(body) AS mentions,
       count(*) FILTER (sentiment_label = 'positive') AS positive,
       count(*) FILTER (sentiment_label = 'negative') AS negative,
       count(*) FILTER (sentiment_label = 'neutral') AS neutral,
       (positive - negative) / nullif(mentions, 0) AS net_sentiment,
       sum(positive - negative) OVER recent / nullif(sum(mentions) OVER recent, 0)
         AS net_sentiment_7d
FROM calendar LEFT JOIN scored_mentions USING (keyword, day)
GROUP BY keyword, day
WINDOW recent AS (PARTITION BY keyword ORDER BY day ROWS 6 PRECEDING)
