-- uses: comment_threads, video_search_hits
SELECT response_id, item_pos, video_id, keyword, polled_at AS record_time,
       '[YTB ' || feed || '] ' || text AS text
FROM comment_threads
SEMI JOIN video_search_hits USING (feed, keyword, polled_at, video_id)
