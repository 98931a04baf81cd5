-- One row per order: first time of each lifecycle status, minutes between them, and its latest event.
WITH steps AS (
    SELECT order_id,
        min(event_ts) FILTER (WHERE status = 'CREATED') AS created_at,
        min(event_ts) FILTER (WHERE status = 'ACCEPTED') AS accepted_at,
        min(event_ts) FILTER (WHERE status = 'PICKED_UP') AS picked_up_at,
        min(event_ts) FILTER (WHERE status = 'DELIVERED') AS delivered_at,
        min(event_ts) FILTER (WHERE status = 'CANCELED') AS canceled_at
    FROM silver_orders GROUP BY order_id
),
latest AS (
    SELECT order_id, restaurant_id, driver_id, status FROM silver_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY event_ts DESC,
            CASE status WHEN 'CREATED' THEN 1 WHEN 'ACCEPTED' THEN 2 WHEN 'PICKED_UP' THEN 3
                        WHEN 'DELIVERED' THEN 4 WHEN 'CANCELED' THEN 5 ELSE 0 END DESC,
            status DESC NULLS LAST, _ingested_at DESC, "offset" DESC
    ) = 1
)
SELECT order_id, restaurant_id, driver_id, status AS current_status,
    created_at, accepted_at, picked_up_at, delivered_at, canceled_at,
    (epoch_us(accepted_at) - epoch_us(created_at)) / 60000000 AS minutes_to_accept,
    (epoch_us(picked_up_at) - epoch_us(accepted_at)) / 60000000 AS minutes_to_pick_up,
    (epoch_us(delivered_at) - epoch_us(picked_up_at)) / 60000000 AS minutes_to_deliver,
    (epoch_us(delivered_at) - epoch_us(created_at)) / 60000000 AS minutes_total,
    coalesce(created_at <= accepted_at, true) AND coalesce(created_at <= picked_up_at, true)
        AND coalesce(created_at <= delivered_at, true) AND coalesce(accepted_at <= picked_up_at, true)
        AND coalesce(accepted_at <= delivered_at, true) AND coalesce(picked_up_at <= delivered_at, true) AS in_order
FROM steps JOIN latest USING (order_id)
