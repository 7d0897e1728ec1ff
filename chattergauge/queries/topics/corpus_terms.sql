-- uses: corpus_documents
-- How often each document holds each term.
WITH words AS (
  SELECT file_path, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '\w+')) AS term
  FROM corpus_documents
)
SELECT file_path, term, count(*)::INT AS term_count
FROM words
WHERE term NOT IN (SELECT lower(term) FROM stop_words)
GROUP BY ALL
