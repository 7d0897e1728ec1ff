-- uses: news_articles
WITH current AS (
  SELECT keyword, url, outlet,
         left(regexp_replace(text, '^[\x00- ]+|[\x00- ]+$', '', 'g'), 512) AS snippet
  FROM news_articles
  WHERE url <> ''
  QUALIFY 1 = row_number() OVER (
    PARTITION BY keyword, url ORDER BY (polled_at, response_id, item_pos) DESC)
), leanings AS (
  SELECT keyword, url, sum(sign(polarity)) AS leaning
  FROM (SELECT *, unnest(regexp_extract_all(lower(replace(snippet, 'İ', 'i ')), '\w+')) AS term
        FROM current)
  JOIN sentiment_lexicon USING (term)
  GROUP BY ALL
)
SELECT keyword, outlet, count(*) AS articles, count(*) FILTER (leaning > 0) AS positive,
       count(*) FILTER (leaning < 0) AS negative,
       (positive - negative) / articles AS net_sentiment,
       sum(positive - negative) OVER coverage / sum(articles) OVER coverage
         AS keyword_net_sentiment
FROM current LEFT JOIN leanings USING (keyword, url)
WHERE outlet IS NOT NULL
GROUP BY keyword, outlet
WINDOW coverage AS (PARTITION BY keyword)
