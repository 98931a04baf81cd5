-- Message payloads found in more than one row of the log.
SELECT value,
       count(DISTINCT (topic, "partition", "offset"))::BIGINT AS positions,
       count(*)::BIGINT AS "rows",
       min("timestamp") AS first_ts,
       max("timestamp") AS last_ts
FROM order_messages
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value
HAVING count(*) > 1
