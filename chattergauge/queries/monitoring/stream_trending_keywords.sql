-- uses: message_keywords
WITH ballots AS (
  SELECT time_bucket(INTERVAL 1 HOUR, record_time) AS hour_start, unnest(keywords) AS term
  FROM message_log JOIN message_keywords USING (record_partition, record_offset)
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, term))::INT AS term_rank,
       term, count(*) AS votes
FROM ballots
GROUP BY hour_start, term
QUALIFY term_rank <= 5
