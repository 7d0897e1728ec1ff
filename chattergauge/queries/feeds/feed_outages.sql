-- uses: search_polls
WITH spells AS (
  SELECT *, count(*) FILTER (NOT failed) OVER history AS spell,
         lead(polled_at) OVER history AS next_at
  FROM search_polls
  WINDOW history AS (PARTITION BY platform, feed, keyword ORDER BY place)
)
SELECT platform, arg_min(response_id, place) AS first_response_id, feed, keyword,
       min(polled_at) AS started_at, max(polled_at) AS last_failed_at, count(*) AS failed_polls,
       arg_max_null(next_at, place) AS recovered_at
FROM spells
WHERE failed
GROUP BY platform, feed, keyword, spell
HAVING count(*) >= 2
