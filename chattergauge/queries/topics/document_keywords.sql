WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i ')), '\w+')) AS term
  FROM documents
), counts AS (
  SELECT doc_id, term, count(*) AS n FROM words
  WHERE term NOT IN (SELECT lower(term) FROM stop_words)
  GROUP BY ALL
), vocabulary AS (
  SELECT term, row_number() OVER (ORDER BY sum(n) DESC, term) AS place,
         ln(((SELECT count(*) FROM documents) + 1) / (count(*) + 1)) AS idf
  FROM counts GROUP BY term HAVING count(*) >= 2 QUALIFY place <= 262144
), chosen AS (
  SELECT doc_id, list(term ORDER BY n * idf DESC, place)[:3] AS keywords
  FROM counts JOIN vocabulary USING (term)
  GROUP BY doc_id
)
SELECT doc_id, coalesce(keywords, []) AS keywords FROM documents LEFT JOIN chosen USING (doc_id)
