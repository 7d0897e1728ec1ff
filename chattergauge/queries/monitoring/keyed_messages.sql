-- uses: message_decode, lexicon_sentiment
-- The messages that have a keyword, with their labels.
SELECT * FROM message_decode JOIN lexicon_sentiment USING (record_partition, record_offset)
WHERE keyword IS NOT NULL
