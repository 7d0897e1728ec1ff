-- uses: repoll_collapse, lexicon_sentiment
-- Each mention with its day, its hour and the label of its first record.
SELECT *, (first_seen AT TIME ZONE 'UTC')::DATE AS day,
       time_bucket(INTERVAL 1 HOUR, first_seen) AS hour_start
FROM repoll_collapse JOIN lexicon_sentiment USING (record_partition, record_offset)
