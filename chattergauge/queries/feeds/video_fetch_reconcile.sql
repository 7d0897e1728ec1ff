-- uses: video_search_hits, comment_threads
WITH listed AS (
  SELECT feed, keyword, polled_at, video_id, count(*) AS n FROM video_search_hits GROUP BY ALL
), fetched AS (
  SELECT feed, keyword, polled_at, video_id, count(DISTINCT response_id) AS n
  FROM comment_responses GROUP BY ALL
), commented AS (
  SELECT feed, keyword, polled_at, video_id, count(*) AS n FROM comment_threads GROUP BY ALL
)
SELECT feed, keyword, polled_at, video_id,
       coalesce(listed.n, 0) AS times_listed,
       coalesce(fetched.n, 0) AS responses,
       coalesce(commented.n, 0) AS comments,
       CASE WHEN listed.n IS NULL THEN 'orphan'
            WHEN fetched.n IS NULL THEN 'not_fetched'
            WHEN commented.n IS NULL THEN 'no_comments'
            ELSE 'ok' END AS state
FROM listed
FULL JOIN fetched USING (feed, keyword, polled_at, video_id)
LEFT JOIN commented USING (feed, keyword, polled_at, video_id)
