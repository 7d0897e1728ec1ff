-- uses: message_decode
-- Every token of each distinct body, with its place and whether it is a stop word.
WITH split AS (
  SELECT DISTINCT body, regexp_extract_all(lower(replace(body, 'İ', 'i ')), '\w+') AS tokens
  FROM message_decode
), placed AS (
  SELECT body, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS term FROM split
)
SELECT *, term IN (SELECT lower(term) FROM stop_words) AS stopped FROM placed
