-- uses: corpus_documents
SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label))::INT - 1 AS label_idx,
       count(*) AS documents, count(*) / sum(count(*)) OVER () AS share
FROM corpus_documents
GROUP BY label
