-- uses: tokenize
-- Each message's terms that the deployed model knows, with their counts and weights.
SELECT *, term_count * idf AS weight
FROM (
  SELECT record_partition, record_offset, term, count(*)::INT AS term_count
  FROM (SELECT record_partition, record_offset, unnest(terms) AS term FROM tokenize)
  GROUP BY ALL
)
JOIN model_terms USING (term)
