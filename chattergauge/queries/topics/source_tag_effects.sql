-- uses: message_decode
WITH texts AS (
  SELECT text, regexp_extract_all(lower(replace(text, 'İ', 'i ')), '\w+') AS tokens
  FROM (SELECT text FROM message_decode UNION SELECT body FROM message_decode)
), known AS (
  SELECT text, term, term_idx, weights, count(*) * idf AS weight
  FROM (SELECT text, unnest(tokens) AS term FROM texts) JOIN model_terms USING (term)
  WHERE term NOT IN (SELECT lower(term) FROM stop_words)
  GROUP BY text, term, term_idx, weights, idf
), chosen AS (
  SELECT text, list(term ORDER BY weight DESC, term_idx)[:3] AS top_terms FROM known GROUP BY text
), candidates AS (
  SELECT text, unnest((SELECT list(model_classes) FROM model_classes), recursive := true) FROM texts
), classed AS (
  SELECT text, coalesce(class_label, 'unknown') AS category,
         intercept + coalesce(sum(weight * weights[class_idx + 1]), 0) AS margin
  FROM candidates LEFT JOIN known USING (text)
  GROUP BY text, class_idx, class_label, intercept
  QUALIFY row_number() OVER (PARTITION BY text ORDER BY margin DESC, class_idx) = 1
), answers AS (
  SELECT text, tokens, category, coalesce(top_terms, []) AS keywords
  FROM texts JOIN classed USING (text) LEFT JOIN chosen USING (text)
)
SELECT platform, feed, count(*) AS records,
       count(*) FILTER (whole.category <> bare.category) AS other_category,
       count(*) FILTER (whole.keywords <> bare.keywords) AS other_keywords,
       count(*) FILTER (NOT list_has_all(bare.tokens, whole.keywords)) AS tag_as_keyword
FROM message_decode AS message
JOIN answers AS whole ON whole.text = message.text
JOIN answers AS bare ON bare.text = message.body
WHERE platform IS NOT NULL
GROUP BY platform, feed
