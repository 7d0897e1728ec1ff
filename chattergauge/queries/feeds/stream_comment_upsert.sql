-- uses: comment_threads
SELECT comment_id, video_id, author_id, text, like_count,
       min(polled_at) OVER same AS first_seen,
       max(polled_at) OVER same AS last_seen
FROM comment_threads
WHERE comment_id IS NOT NULL
WINDOW same AS (PARTITION BY comment_id)
QUALIFY row_number() OVER (same ORDER BY (polled_at, response_id, item_pos) DESC) = 1
