-- uses: message_decode
WITH judged AS (
  SELECT *, regexp_full_match(coalesce(text, ''), '[\t-\r\x1c-\x1f\p{Z}]*')
            AND NOT regexp_matches(coalesce(text, ''), '[\x{a0}\x{2007}\x{202f}]') AS skipped
  FROM message_decode
), cut AS (
  SELECT *, if(skipped, NULL, left(regexp_replace(text, '^[\x00- ]+|[\x00- ]+$', '', 'g'), 512))
              AS snippet
  FROM judged
)
SELECT record_partition, record_offset, skipped, snippet,
       '{"inputs":"' || array_to_string([
         CASE WHEN c IN ('\', '"') THEN '\' || c
              WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
              WHEN unicode(c) BETWEEN 0 AND 31 THEN printf('\u%04x', unicode(c))
              ELSE c END
         FOR c IN string_split(snippet, '')], '') || '"}' AS payload
FROM cut
