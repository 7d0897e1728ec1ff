-- uses: repoll_collapse
WITH tagged AS (
  SELECT keyword, platform, floor(epoch(first_seen) / 3600)::BIGINT AS hour
  FROM repoll_collapse
  WHERE platform IS NOT NULL
), calendar AS (
  SELECT keyword, unnest((SELECT generate_series(min(hour), max(hour)) FROM tagged)) AS hour
  FROM (SELECT DISTINCT keyword FROM tagged)
), series AS (
  SELECT keyword, hour, count(*) FILTER (platform = 'NEWS') AS news,
         count(*) FILTER (platform = 'YTB') AS comments
  FROM calendar LEFT JOIN tagged USING (keyword, hour)
  GROUP BY ALL
)
SELECT early.keyword, lag_hours, count(late.hour) AS pairs,
       round(nullif(corr(early.news, late.comments), 'NaN'), 9) AS correlation
FROM (SELECT *, unnest(range(7))::INT AS lag_hours FROM series) AS early
LEFT JOIN series AS late ON late.keyword = early.keyword AND late.hour = early.hour + lag_hours
GROUP BY ALL
