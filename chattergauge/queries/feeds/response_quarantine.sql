-- uses: response_pages
SELECT source, response_id, keyword, http_status,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN page IS NULL THEN 'malformed'
            ELSE 'no_list' END AS reason,
       page ->> if(source = 'news', '$.message', '$.error.message') AS message
FROM response_pages
WHERE items IS NULL
