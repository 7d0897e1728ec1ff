-- uses: response_items
SELECT response_id, item_pos, feed, keyword, polled_at, video_id,
       item ->> '$.id' AS comment_id,
       item ->> '$.snippet.topLevelComment.snippet.authorChannelId.value' AS author_id,
       (item ->> '$.snippet.topLevelComment.snippet.likeCount')::BIGINT AS like_count,
       item ->> '$.snippet.topLevelComment.snippet.textOriginal' AS text
FROM response_items
WHERE source = 'comment' AND text <> ''
