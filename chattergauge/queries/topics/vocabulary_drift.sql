-- uses: vocabulary_fit, tokenize
WITH traffic AS (
  SELECT term, count(*) AS records
  FROM (SELECT unnest(list_distinct(terms)) AS term FROM tokenize)
  GROUP BY term
)
SELECT term,
       CASE WHEN fitted.idf IS NULL THEN 'dropped' WHEN deployed.idf IS NULL THEN 'added'
            ELSE 'kept' END AS change,
       deployed.idf AS old_idf, fitted.idf AS new_idf, coalesce(records, 0) AS records
FROM model_terms AS deployed
FULL JOIN vocabulary_fit AS fitted USING (term)
LEFT JOIN traffic USING (term)
