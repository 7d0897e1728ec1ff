-- uses: tokenize
WITH uses AS (
  SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, coalesce(platform, 'OTHER') AS platform,
         [record_partition, record_offset] AS place, unnest(list_append(terms, NULL)) AS term
  FROM message_decode JOIN tokenize USING (record_partition, record_offset)
)
SELECT day, platform, count(DISTINCT place) AS records, count(term) AS terms,
       count(term_idx) AS known_terms,
       count(DISTINCT term) FILTER (term_idx IS NULL) AS distinct_unknown,
       records - count(DISTINCT place) FILTER (term_idx IS NOT NULL) AS blind_records,
       known_terms / nullif(terms, 0) AS coverage
FROM uses LEFT JOIN model_terms USING (term)
GROUP BY day, platform
