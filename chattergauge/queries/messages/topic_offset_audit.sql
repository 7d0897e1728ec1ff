WITH steps AS (
  SELECT record_partition, record_offset,
         record_offset - lag(record_offset) OVER arrival - 1 AS skipped,
         (epoch_us(max(record_time) OVER arrival) - epoch_us(record_time)) // 1000 AS lateness
  FROM message_log
  WINDOW arrival AS (PARTITION BY record_partition ORDER BY record_offset)
)
SELECT record_partition, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS gaps,
       count(*) FILTER (lateness > 10000) AS late_records,
       max(lateness) AS max_lateness_ms
FROM steps
GROUP BY record_partition
