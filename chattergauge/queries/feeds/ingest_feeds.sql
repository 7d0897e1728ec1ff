-- uses: ingest_news_stream, ingest_comments_stream
SELECT 'NEWS' AS platform, response_id, item_pos, keyword, text FROM ingest_news_stream
UNION ALL
SELECT 'YTB', response_id, item_pos, keyword, text FROM ingest_comments_stream
