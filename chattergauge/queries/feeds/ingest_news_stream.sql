-- uses: news_articles
SELECT response_id, item_pos, keyword, polled_at AS record_time,
       '[NEWS ' || feed || '] ' || text AS text
FROM news_articles
