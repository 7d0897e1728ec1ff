-- uses: video_search_hits, comment_threads
WITH videos AS (
  SELECT video_id, title FROM video_search_hits
  QUALIFY 1 = row_number() OVER (
    PARTITION BY video_id ORDER BY (polled_at, response_id, item_pos) DESC)
), current AS (
  SELECT video_id, comment_id, 1 + greatest(coalesce(like_count, 0), 0)::HUGEINT AS weight,
         left(regexp_replace(text, '^[\x00- ]+|[\x00- ]+$', '', 'g'), 512) AS snippet
  FROM comment_threads
  WHERE comment_id IS NOT NULL
  QUALIFY 1 = row_number() OVER (
    PARTITION BY video_id, comment_id ORDER BY (polled_at, response_id, item_pos) DESC)
), leanings AS (
  SELECT video_id, comment_id, sign(sum(sign(polarity))) AS leaning
  FROM (SELECT *, unnest(regexp_extract_all(lower(replace(snippet, 'İ', 'i ')), '\w+')) AS term
        FROM current)
  JOIN sentiment_lexicon USING (term)
  GROUP BY ALL
)
SELECT video_id, title, count(comment_id) AS comments, count(*) FILTER (leaning > 0) AS positive,
       count(*) FILTER (leaning < 0) AS negative,
       sum(weight * coalesce(leaning, 0)) / sum(weight) AS weighted_net
FROM videos LEFT JOIN current USING (video_id) LEFT JOIN leanings USING (video_id, comment_id)
GROUP BY video_id, title
