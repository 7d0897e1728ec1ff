-- uses: post_tokens
WITH words AS (
  SELECT *, count(*) OVER (PARTITION BY term) AS uses, count(*) OVER () AS total FROM post_tokens
)
SELECT one.term AS first_term, two.term AS second_term, count(*) AS occurrences,
       occurrences * one.total / (one.uses * two.uses) AS lift
FROM words AS one JOIN words AS two ON two.body = one.body AND two.place = one.place + 1
WHERE NOT one.stopped AND NOT two.stopped
GROUP BY one.term, two.term, one.total, one.uses, two.uses
HAVING occurrences >= 5 AND lift >= 10
