-- Each message's payload as eleven typed fields; wrong JSON types and broken text give NULL.
WITH m AS (
    SELECT "partition", "offset",
        CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
             THEN decode(value) END AS j
    FROM order_messages
)
SELECT "partition", "offset",
    CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END AS order_id,
    CASE WHEN json_type(j, '$.customer_id') = 'VARCHAR' THEN json_extract_string(j, '$.customer_id') END AS customer_id,
    CASE WHEN json_type(j, '$.restaurant_id') = 'VARCHAR' THEN json_extract_string(j, '$.restaurant_id') END AS restaurant_id,
    CASE WHEN json_type(j, '$.driver_id') = 'VARCHAR' THEN json_extract_string(j, '$.driver_id') END AS driver_id,
    CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status,
    CASE WHEN json_type(j, '$.order_value_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.order_value_usd')::DOUBLE END AS order_value_usd,
    CASE WHEN json_type(j, '$.eta_minutes') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract(j, '$.eta_minutes') AS INTEGER) END AS eta_minutes,
    CASE WHEN json_type(j, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.lat')::DOUBLE END AS lat,
    CASE WHEN json_type(j, '$.lng') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.lng')::DOUBLE END AS lng,
    CASE WHEN json_type(j, '$.event_ts') = 'VARCHAR' THEN json_extract_string(j, '$.event_ts') END AS event_ts,
    CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN json_extract_string(j, '$.source') END AS source
FROM m
