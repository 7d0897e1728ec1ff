-- uses: keyed_messages
WITH gaps AS (
  SELECT *, epoch_us(event_time)
            - epoch_us(lag(event_time) OVER (PARTITION BY keyword ORDER BY event_time)) AS gap
  FROM keyed_messages
), bursts AS (
  SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY keyword ORDER BY event_time)
              AS burst
  FROM gaps
)
SELECT keyword, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS records,
       count(*) FILTER (sentiment_label = 'negative') AS negative
FROM bursts
GROUP BY keyword, burst
HAVING count(*) >= 5
