-- uses: repoll_collapse
WITH judged AS (
  SELECT *, regexp_extract_all(lower(replace(keyword, 'İ', 'i ')), '\w+') AS wanted,
         regexp_extract_all(lower(replace(body, 'İ', 'i ')), '\w+') AS held,
         if(wanted = [], contains(lower(body), lower(keyword)), list_has_all(held, wanted)) AS named
  FROM repoll_collapse
), configured AS (
  SELECT keyword, count(*) AS searches FROM feed_configs GROUP BY keyword
)
SELECT keyword, coalesce(searches, 0) AS configs, count(body) AS mentions,
       count(*) FILTER (named) AS naming, max(last_seen) AS last_seen,
       naming / nullif(mentions, 0) AS relevance,
       CASE WHEN configs = 0 THEN 'retired' WHEN mentions = 0 THEN 'silent' ELSE 'active' END
         AS state
FROM configured FULL JOIN judged USING (keyword)
GROUP BY keyword, searches
