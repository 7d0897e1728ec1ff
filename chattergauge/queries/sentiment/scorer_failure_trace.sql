-- uses: sentiment_replies
WITH failures AS (
  SELECT DISTINCT c.*, try_cast(body AS JSON) AS reply
  FROM scorer_calls c JOIN sentiment_replies r USING (call_id) WHERE outcome <> 'ok'
)
SELECT call_id, record_partition, record_offset, called_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'refused'
            WHEN reply IS NULL THEN 'malformed'
            WHEN json_type(reply, '$.error') = 'VARCHAR' THEN 'logic_error'
            ELSE 'unknown_payload' END AS reason,
       if(reason = 'logic_error', reply ->> '$.error', left(body, 120)) AS detail
FROM failures
