-- uses: message_decode
-- DuckDB lowers a dotted capital I to a bare i; Unicode adds a combining dot, which ends a token.
WITH split AS (
  SELECT record_partition, record_offset,
         regexp_extract_all(lower(replace(coalesce(text, ''), 'İ', 'i ')), '\w+') AS tokens,
         (SELECT coalesce(list(lower(term)), []) FROM stop_words) AS stopped
  FROM message_decode
)
SELECT record_partition, record_offset, tokens,
       [token FOR token IN tokens IF NOT list_contains(stopped, token)] AS terms
FROM split
