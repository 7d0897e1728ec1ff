-- uses: news_articles
SELECT url, outlet, title, text,
       min(polled_at) OVER article AS first_seen,
       max(polled_at) OVER article AS last_seen,
       list_sort(list(DISTINCT keyword) OVER article) AS keywords
FROM news_articles
WHERE url <> ''
WINDOW article AS (PARTITION BY url)
QUALIFY row_number() OVER (article ORDER BY (polled_at, response_id, item_pos) DESC) = 1
