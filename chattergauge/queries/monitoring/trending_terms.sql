-- uses: repoll_collapse, post_tokens
WITH daily AS (
  SELECT (first_seen AT TIME ZONE 'UTC')::DATE AS day, term, count(*) AS mentions
  FROM repoll_collapse
  JOIN (SELECT DISTINCT body, term FROM post_tokens WHERE NOT stopped) USING (body)
  GROUP BY ALL
), compared AS (
  SELECT today.*, coalesce(yesterday.mentions, 0) AS previous_mentions,
         (today.mentions + 1) / (previous_mentions + 1) AS growth
  FROM daily AS today
  LEFT JOIN daily AS yesterday ON yesterday.term = today.term AND yesterday.day = today.day - 1
  WHERE today.mentions >= 3
)
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY growth DESC, mentions DESC, term))::INT
         AS trend_rank,
       term, mentions, previous_mentions, growth
FROM compared
QUALIFY trend_rank <= 10
