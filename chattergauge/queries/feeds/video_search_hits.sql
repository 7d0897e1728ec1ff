-- uses: response_items
SELECT response_id, item_pos, feed, keyword, polled_at,
       item ->> '$.id.videoId' AS video_id,
       item ->> '$.snippet.title' AS title,
       item ->> '$.snippet.channelId' AS channel_id
FROM response_items
WHERE source = 'video'
  AND (item ->> '$.id.kind') = 'youtube#video'
  AND (item ->> '$.id.videoId') <> ''
