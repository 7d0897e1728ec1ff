-- uses: news_articles
WITH RECURSIVE seen AS (
  SELECT url, outlet, polled_at,
         regexp_replace(lower(title), '^[\x00- ]+|[\x00- ]+$', '', 'g') AS headline
  FROM news_articles
  WHERE url <> ''
), articles AS (
  SELECT url, min(polled_at) AS first_seen FROM seen GROUP BY url
), headlines AS (
  SELECT DISTINCT url, headline FROM seen WHERE headline <> ''
), reach AS (
  SELECT url, url AS member FROM articles
  UNION
  SELECT reach.url, other.url
  FROM reach
  JOIN headlines AS own ON own.url = reach.member
  JOIN headlines AS other USING (headline)
)
SELECT reach.url, first_seen, arg_min(member, (polled_at, member)) AS story_url,
       count(DISTINCT member) AS story_articles, count(DISTINCT outlet) AS story_outlets
FROM reach JOIN articles USING (url) JOIN seen ON seen.url = member
GROUP BY ALL
