-- uses: search_polls, news_articles, video_search_hits
WITH found AS (
  SELECT 'NEWS' AS platform, response_id, url AS item FROM news_articles WHERE url <> ''
  UNION ALL SELECT 'YTB', response_id, video_id FROM video_search_hits
), marked AS (
  SELECT *, min(place) OVER (PARTITION BY platform, feed, keyword, item) < place AS seen_before
  FROM search_polls LEFT JOIN found USING (platform, response_id)
), judged AS (
  SELECT *, NOT failed AND bool_and(item IS NULL OR seen_before)
                             OVER (PARTITION BY platform, response_id) AS idle
  FROM marked
)
SELECT platform, feed, keyword,
       count(DISTINCT response_id) AS polls,
       count(DISTINCT response_id) FILTER (failed) AS failed_polls,
       count(item) AS items,
       count(DISTINCT item) AS distinct_items,
       count(DISTINCT response_id) FILTER (idle) AS idle_polls,
       1 - distinct_items / nullif(items, 0) AS repeat_share
FROM judged
GROUP BY platform, feed, keyword
