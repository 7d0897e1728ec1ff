-- uses: response_pages
-- One row per element of a usable response's list.
SELECT source, response_id, feed, keyword, polled_at, video_id,
       generate_subscripts(items, 1)::INT - 1 AS item_pos, unnest(items) AS item
FROM response_pages
