-- uses: corpus_terms
SELECT term, (row_number() OVER (ORDER BY sum(term_count) DESC, term))::INT - 1 AS term_idx,
       sum(term_count)::BIGINT AS total_count, count(*) AS doc_freq,
       ln(((SELECT count(*) FROM corpus_documents) + 1) / (count(*) + 1)) AS idf
FROM corpus_terms
GROUP BY term
HAVING count(*) >= 2
QUALIFY term_idx < 262144
