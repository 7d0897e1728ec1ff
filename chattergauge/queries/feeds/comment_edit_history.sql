-- uses: comment_threads
WITH changes AS (
  SELECT comment_id, text, polled_at, row_number() OVER history AS place,
         count(*) OVER (PARTITION BY comment_id) AS total
  FROM comment_threads
  WHERE comment_id IS NOT NULL
  WINDOW history AS (PARTITION BY comment_id ORDER BY polled_at, response_id, item_pos)
  QUALIFY text IS DISTINCT FROM lag(text) OVER history
)
SELECT comment_id, (row_number() OVER versions)::INT AS version, text,
       polled_at AS valid_from, lead(polled_at) OVER versions AS valid_to,
       coalesce(lead(place) OVER versions, total + 1) - place AS sightings
FROM changes
WINDOW versions AS (PARTITION BY comment_id ORDER BY place)
