-- uses: message_decode
SELECT line, count(*) AS copies
FROM (SELECT unnest(string_split('Printer: ' || text, chr(10))) AS line FROM message_decode)
GROUP BY line
