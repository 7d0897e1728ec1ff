-- uses: response_items
SELECT response_id, item_pos, feed, keyword, polled_at,
       item ->> '$.url' AS url,
       item ->> '$.source.name' AS outlet,
       item ->> '$.title' AS title,
       CASE WHEN regexp_full_match(item ->> '$.publishedAt', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(item ->> '$.publishedAt', '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC'
       END AS published_at,
       concat(item ->> '$.title', ' ', chr(10), ' ', item ->> '$.description') AS text
FROM response_items
WHERE source = 'news'
