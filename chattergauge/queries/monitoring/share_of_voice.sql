-- uses: repoll_collapse
WITH counts AS (
  SELECT (first_seen AT TIME ZONE 'UTC')::DATE AS day, keyword, count(*) AS mentions
  FROM repoll_collapse
  GROUP BY ALL
), shares AS (
  SELECT *, mentions / sum(mentions) OVER (PARTITION BY day) AS share,
         (rank() OVER (PARTITION BY day ORDER BY mentions DESC))::INT AS voice_rank
  FROM counts
)
SELECT today.*,
       CASE WHEN today.day - 1 IN (SELECT day FROM counts) THEN coalesce(yesterday.share, 0) END
         AS previous_share
FROM shares AS today
LEFT JOIN shares AS yesterday
  ON yesterday.keyword = today.keyword AND yesterday.day = today.day - 1
