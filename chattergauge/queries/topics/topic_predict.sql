-- uses: known_message_terms
WITH candidates AS (
  SELECT record_partition, record_offset,
         unnest((SELECT list(model_classes) FROM model_classes), recursive := true)
  FROM message_log
), margins AS (
  SELECT record_partition, record_offset, class_idx, class_label,
         intercept + coalesce(sum(weight * weights[class_idx + 1]), 0) AS margin
  FROM candidates LEFT JOIN known_message_terms USING (record_partition, record_offset)
  GROUP BY record_partition, record_offset, class_idx, class_label, intercept
), shifted AS (
  SELECT *, exp(margin - max(margin) OVER (PARTITION BY record_partition, record_offset)) AS odds
  FROM margins
)
SELECT record_partition, record_offset, class_idx AS category_idx,
       coalesce(class_label, 'unknown') AS category, odds / sum(odds) OVER classes AS probability
FROM shifted
WINDOW classes AS (PARTITION BY record_partition, record_offset)
QUALIFY row_number() OVER (classes ORDER BY margin DESC, class_idx) = 1
