-- uses: scored_mentions
WITH hourly AS (
  SELECT keyword, hour_start, count(*) AS negatives FROM scored_mentions
  WHERE sentiment_label = 'negative'
  GROUP BY ALL
), baselines AS (
  SELECT this.*, coalesce(sum(past.negatives), 0) AS total,
         coalesce(sum(past.negatives * past.negatives), 0) AS squares
  FROM hourly AS this
  LEFT JOIN hourly AS past
    ON past.keyword = this.keyword
   AND epoch(this.hour_start) - epoch(past.hour_start) BETWEEN 3600 AND 24 * 3600
  GROUP BY ALL
)
SELECT keyword, hour_start, negatives, total / 24 AS baseline_mean,
       sqrt(24 * squares - total * total) / 24 AS baseline_sd
FROM baselines
WHERE negatives >= 3 AND 24 * negatives > total
  AND (24 * negatives - total) * (24 * negatives - total) > 9 * (24 * squares - total * total)
