-- uses: current_posts
-- Each config with the posts that name its keyword, whatever their date.
-- DuckDB lowers a dotted capital I to a bare i; Unicode adds a combining dot, which ends a token.
WITH searches AS (
  SELECT *, regexp_extract_all(lower(replace(keyword, 'İ', 'i ')), '\w+') AS wanted,
         (as_of - from_days)::TIMESTAMP AT TIME ZONE 'UTC' AS published_after,
         (as_of - to_days)::TIMESTAMP AT TIME ZONE 'UTC' AS published_before
  FROM feed_configs
), posts AS (
  SELECT *,
         regexp_extract_all(lower(replace(concat(title, ' ', body), 'İ', 'i ')), '\w+') AS held
  FROM current_posts
  WHERE kind IN ('article', 'video', 'channel', 'playlist')
)
SELECT *, published_at >= published_after AND published_at < published_before AS in_window
FROM searches JOIN posts USING (platform)
WHERE len(wanted) > 0 AND list_has_all(held, wanted)
