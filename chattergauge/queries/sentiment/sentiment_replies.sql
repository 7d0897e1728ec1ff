WITH parsed AS (
  SELECT DISTINCT *, try_cast(body AS JSON) AS reply,
         CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN NULL
              WHEN json_type(reply, '$[0]') = 'OBJECT' THEN reply -> '$[0]'
              WHEN json_type(reply, '$[0][0]') = 'OBJECT' THEN reply -> '$[0][0]' END AS candidate
  FROM scorer_calls
)
SELECT call_id, record_partition, record_offset, called_at,
       CASE WHEN candidate IS NOT NULL THEN 'ok'
            WHEN http_status BETWEEN 200 AND 299 THEN 'bad_body'
            ELSE 'http_error' END AS outcome,
       if(json_type(candidate, '$.label') = 'VARCHAR', candidate ->> '$.label', 'neutral')
         AS sentiment_label,
       if(json_type(candidate, '$.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(candidate ->> '$.score' AS DOUBLE), 0) AS sentiment_score,
       elapsed_ns // 1000000 AS latency_ms
FROM parsed
