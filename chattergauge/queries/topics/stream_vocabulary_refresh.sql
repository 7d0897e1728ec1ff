-- uses: vocabulary_fit
SELECT term, term_idx, total_count, doc_freq, idf, min(modified_at) AS first_used
FROM vocabulary_fit JOIN corpus_terms USING (term) JOIN corpus_documents USING (file_path)
GROUP BY ALL
