-- uses: vocabulary_fit
WITH sized AS (
  SELECT file_path, label, count(*) OVER (PARTITION BY label) AS labelled, count(*) OVER () AS n
  FROM corpus_documents
), cells AS (
  SELECT label, term, n, count(*)::HUGEINT AS a, doc_freq - a AS b, labelled - a AS c,
         n - a - b - c AS d
  FROM sized JOIN corpus_terms USING (file_path) JOIN vocabulary_fit USING (term)
  GROUP BY label, term, n, doc_freq, labelled
), scored AS (
  SELECT *, n * (a * d - b * c) * (a * d - b * c) / ((a + b) * (c + d) * (a + c) * (b + d))
              AS chi_square
  FROM cells
  WHERE a * d > b * c
)
SELECT label,
       (row_number() OVER (PARTITION BY label ORDER BY round(chi_square, 6) DESC, term))::INT
         AS term_rank,
       term, a::BIGINT AS label_docs, b::BIGINT AS other_docs, chi_square
FROM scored
QUALIFY term_rank <= 20
