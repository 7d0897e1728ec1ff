-- uses: scored_mentions, post_tokens
WITH sided AS (
  SELECT keyword, body, sentiment_label AS side,
         count(*) OVER (PARTITION BY keyword, sentiment_label) AS all_own,
         count(*) OVER (PARTITION BY keyword) - all_own AS all_other
  FROM scored_mentions
  WHERE sentiment_label <> 'neutral'
), counts AS (
  SELECT keyword, side, term, all_own, all_other, count(*) AS side_mentions,
         (sum(count(*)) OVER (PARTITION BY keyword, term) - count(*))::BIGINT AS other_mentions
  FROM sided
  JOIN (SELECT DISTINCT body, term FROM post_tokens WHERE NOT stopped) USING (body)
  ANTI JOIN sentiment_lexicon USING (term)
  GROUP BY keyword, side, term, all_own, all_other
), lifted AS (
  SELECT *, (side_mentions + 1) * (all_other + 2) / ((other_mentions + 1) * (all_own + 2)) AS lift
  FROM counts
  WHERE side_mentions >= 3
)
SELECT keyword, side,
       (row_number() OVER (PARTITION BY keyword, side
                           ORDER BY lift DESC, side_mentions DESC, term))::INT AS term_rank,
       term, side_mentions, other_mentions, lift
FROM lifted
QUALIFY term_rank <= 5
