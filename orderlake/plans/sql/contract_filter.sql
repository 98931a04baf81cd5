-- Bronze rows meeting the row contract, in Silver's shape.
WITH
tagged AS (
    SELECT
        b.*,
        CASE WHEN regexp_matches(b.event_ts, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$')
            THEN try_strptime(
                regexp_extract(b.event_ts, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$', 1)
                || 'T' || regexp_extract(b.event_ts, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$', 2)
                || '.' || rpad(substr(regexp_extract(b.event_ts, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$', 3), 1, 6), 6, '0')
                || CASE WHEN regexp_extract(b.event_ts, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$', 4) IN ('', 'Z') THEN '+00:00'
                        ELSE regexp_extract(b.event_ts, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?$', 4) END,
                '%Y-%m-%dT%H:%M:%S.%f%z')
        END AS event_ts_parsed
    FROM bronze_orders b
),
reasons AS (
    SELECT
        *,
        concat_ws(',',
            CASE WHEN order_id IS NULL THEN 'null_order_id' END,
            CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
            CASE WHEN event_ts_parsed IS NULL THEN 'bad_event_ts' END,
            CASE WHEN order_value_usd IS NULL THEN 'null_order_value' END,
            CASE WHEN order_value_usd < 0 THEN 'negative_order_value' END
        ) AS _reject_reason
    FROM tagged
)
SELECT kafka_key, order_id, customer_id, restaurant_id, driver_id, status, order_value_usd, eta_minutes, lat, lng, source, raw_value, topic, "partition", "offset", kafka_ts, _ingested_at, event_ts_parsed AS event_ts FROM reasons WHERE _reject_reason = ''
