-- uses: known_message_terms
SELECT record_partition, record_offset,
       coalesce(list(term ORDER BY weight DESC, term_idx) FILTER (term IS NOT NULL), [])[:3]
         AS keywords
FROM message_log LEFT JOIN known_message_terms USING (record_partition, record_offset)
GROUP BY record_partition, record_offset
