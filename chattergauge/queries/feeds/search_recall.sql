-- uses: config_matches, per_feed_limit
WITH posts AS (
  SELECT platform, keyword, post_id, count(*) FILTER (in_window) AS windows,
         count(hit_rank) AS pages
  FROM config_matches LEFT JOIN per_feed_limit USING (config_id, post_id)
  GROUP BY ALL
)
SELECT platform, keyword, count(post_id) AS matching,
       count(*) FILTER (windows >= 1) AS in_window,
       count(*) FILTER (windows >= 2) AS in_several,
       count(*) FILTER (pages >= 1) AS returned,
       returned / nullif(matching, 0) AS recall
FROM (SELECT DISTINCT platform, keyword FROM feed_configs)
LEFT JOIN posts USING (platform, keyword)
GROUP BY platform, keyword
