WITH decoded AS (
  SELECT *, decode(record_value, 'replace') AS text,
         regexp_extract(text, '(?s)^\[(NEWS|YTB) ([^\]]+)\] (.*)', ['platform', 'feed', 'body'])
           AS tag
  FROM message_log
)
SELECT record_partition, record_offset, record_time AS event_time,
       decode(record_key, 'replace') AS keyword, text,
       nullif(tag.platform, '') AS platform, nullif(tag.feed, '') AS feed,
       if(tag.platform <> '', tag.body, text) AS body
FROM decoded
