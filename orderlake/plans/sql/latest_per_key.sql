-- The latest landed Bronze row per (order_id, status), valid or not.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, status
        ORDER BY _ingested_at DESC, kafka_ts DESC, "partition" DESC, "offset" DESC,
            kafka_key DESC NULLS LAST, customer_id DESC NULLS LAST, restaurant_id DESC NULLS LAST, driver_id DESC NULLS LAST, order_value_usd DESC NULLS LAST, eta_minutes DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST, event_ts DESC NULLS LAST, source DESC NULLS LAST, raw_value DESC NULLS LAST, topic DESC NULLS LAST
    ) AS rn
    FROM bronze_orders
)
WHERE rn = 1
