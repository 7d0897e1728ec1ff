-- uses: message_decode
SELECT record_partition, record_offset, keyword, platform, body, event_time AS first_seen,
       max(event_time) OVER mention AS last_seen, count(*) OVER mention AS copies
FROM message_decode
WHERE keyword IS NOT NULL AND body IS NOT NULL
WINDOW mention AS (PARTITION BY keyword, body)
QUALIFY row_number() OVER (mention ORDER BY event_time, record_partition, record_offset) = 1
