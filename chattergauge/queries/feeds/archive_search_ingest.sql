-- uses: per_feed_limit, current_posts
WITH comments AS (
  SELECT config_id, post.post_id, keyword, feed, body
  FROM per_feed_limit AS hit
  JOIN feed_configs USING (config_id)
  JOIN current_posts AS post ON post.parent_id = hit.post_id
  WHERE hit.kind = 'video' AND post.kind = 'comment'
  QUALIFY max_results >= row_number() OVER (
    PARTITION BY config_id, hit.post_id ORDER BY post.published_at DESC NULLS LAST, post.post_id)
)
SELECT config_id, post_id, keyword,
       concat('[NEWS ', feed, '] ', title, ' ', chr(10), ' ', body) AS text
FROM per_feed_limit JOIN feed_configs USING (config_id) JOIN current_posts USING (post_id, kind)
WHERE kind = 'article'
UNION ALL
SELECT config_id, post_id, keyword, '[YTB ' || feed || '] ' || body FROM comments WHERE body <> ''
