-- Silver with refined Bronze past Silver's latest event upserted by (order_id, status).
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
,
refined AS (
    SELECT kafka_key, order_id, customer_id, restaurant_id, driver_id, status, order_value_usd, eta_minutes, lat, lng, source, raw_value, topic, "partition", "offset", kafka_ts, _ingested_at, event_ts_parsed AS event_ts
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, status
            ORDER BY _ingested_at DESC, kafka_ts DESC, "partition" DESC, "offset" DESC,
            kafka_key DESC NULLS LAST, customer_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, driver_id DESC NULLS LAST, order_value_usd DESC NULLS LAST, eta_minutes DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST, source DESC NULLS LAST, raw_value DESC NULLS LAST, topic DESC NULLS LAST, event_ts_parsed DESC NULLS LAST
        ) AS rn
        FROM reasons
        WHERE _reject_reason = ''
    )
    WHERE rn = 1
)
, mark AS (SELECT coalesce(max(event_ts), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS m FROM silver_orders)
, loaded AS (SELECT * FROM refined WHERE event_ts > (SELECT m FROM mark))
SELECT s.* FROM silver_orders s
WHERE NOT EXISTS (
    SELECT 1 FROM loaded r
    WHERE r.order_id IS NOT DISTINCT FROM s.order_id AND r.status IS NOT DISTINCT FROM s.status
)
UNION ALL
SELECT * FROM loaded
