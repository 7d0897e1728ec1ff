-- uses: config_matches
SELECT config_id,
       (row_number() OVER (PARTITION BY config_id ORDER BY published_at DESC, post_id))::INT
         AS hit_rank,
       post_id, kind, published_at
FROM config_matches
WHERE in_window
QUALIFY hit_rank <= max_results
