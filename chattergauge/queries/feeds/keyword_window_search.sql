-- uses: config_matches
SELECT config_id, post_id, keyword, published_after, published_before, kind, published_at
FROM config_matches
WHERE in_window
