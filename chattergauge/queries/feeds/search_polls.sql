-- uses: response_pages
-- Every news and video search, with its place in its feed's history.
SELECT if(source = 'news', 'NEWS', 'YTB') AS platform, feed, keyword, polled_at, response_id,
       items IS NULL AS failed,
       row_number() OVER (PARTITION BY source, feed, keyword ORDER BY polled_at, response_id)
         AS place
FROM response_pages
WHERE source <> 'comment'
