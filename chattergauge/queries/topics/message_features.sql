-- uses: known_message_terms
SELECT record_partition, record_offset,
       coalesce(list(term_idx ORDER BY term_idx) FILTER (term IS NOT NULL), []) AS term_idxs,
       coalesce(list(term_count ORDER BY term_idx) FILTER (term IS NOT NULL), []) AS term_counts,
       coalesce(list(weight ORDER BY term_idx) FILTER (term IS NOT NULL), []) AS weights
FROM message_log LEFT JOIN known_message_terms USING (record_partition, record_offset)
GROUP BY record_partition, record_offset
