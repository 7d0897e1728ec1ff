-- uses: vocabulary_fit
SELECT file_path, term, term_idx, term_count, term_count * idf AS weight
FROM corpus_terms JOIN vocabulary_fit USING (term)
