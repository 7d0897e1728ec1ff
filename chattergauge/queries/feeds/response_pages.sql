-- Every response once, with its parsed body and its list; `items` is null if it is unusable.
WITH responses AS (
  SELECT 'news' AS source, * FROM news_responses
  UNION BY NAME SELECT 'video' AS source, * FROM video_responses
  UNION BY NAME SELECT 'comment' AS source, * FROM comment_responses
), parsed AS (
  SELECT *, try_cast(body AS JSON) AS page,
         page -> if(source = 'news', '$.articles', '$.items') AS listed
  FROM responses
)
SELECT *, CASE WHEN json_type(listed) = 'ARRAY' THEN listed -> '$[*]' END AS items
FROM parsed
