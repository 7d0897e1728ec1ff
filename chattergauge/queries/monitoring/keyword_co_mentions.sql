-- uses: post_tokens
WITH tracked AS (
  SELECT keyword,
         list_distinct(regexp_extract_all(lower(replace(keyword, 'İ', 'i ')), '\w+')) AS wanted
  FROM (SELECT DISTINCT keyword FROM feed_configs)
), named AS (
  SELECT body, keyword, wanted, count(*) OVER (PARTITION BY keyword) AS posts
  FROM (SELECT *, unnest(wanted) AS term FROM tracked) JOIN post_tokens USING (term)
  GROUP BY body, keyword, wanted
  HAVING count(DISTINCT term) = len(wanted)
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.posts AS posts_a, b.posts AS posts_b,
       count(*) AS posts_both, posts_both / (a.posts + b.posts - posts_both) AS overlap
FROM named AS a JOIN named AS b USING (body)
WHERE a.keyword < b.keyword
  AND NOT list_has_all(a.wanted, b.wanted) AND NOT list_has_all(b.wanted, a.wanted)
GROUP BY a.keyword, b.keyword, a.posts, b.posts
