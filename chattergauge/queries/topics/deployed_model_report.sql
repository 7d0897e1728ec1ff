-- uses: corpus_terms
WITH candidates AS (
  SELECT file_path, label,
         unnest((SELECT list(model_classes) FROM model_classes), recursive := true)
  FROM corpus_documents
), predictions AS (
  SELECT file_path, label, coalesce(class_label, 'unknown') AS category,
         intercept + coalesce(sum(term_count * idf * weights[class_idx + 1]), 0) AS margin
  FROM candidates LEFT JOIN corpus_terms USING (file_path) LEFT JOIN model_terms USING (term)
  GROUP BY file_path, label, class_idx, class_label, intercept
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY margin DESC, class_idx) = 1
), roles AS (
  SELECT label, true AS is_label, label = category AS agrees FROM predictions
  UNION ALL SELECT category, false, false FROM predictions
)
SELECT label, count(*) FILTER (is_label) AS documents, count(*) FILTER (NOT is_label) AS predicted,
       count(*) FILTER (agrees) AS correct,
       correct / nullif(predicted, 0) AS "precision", correct / nullif(documents, 0) AS recall,
       2 * correct / (documents + predicted) AS f1
FROM roles
GROUP BY label
