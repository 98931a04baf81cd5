-- Each order's latest Silver event and its number of rows.
SELECT order_id, status, restaurant_id, driver_id, event_ts, event_count FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id)::BIGINT AS event_count,
        row_number() OVER (
            PARTITION BY order_id
            ORDER BY event_ts DESC NULLS LAST,
                CASE status WHEN 'CREATED' THEN 1 WHEN 'ACCEPTED' THEN 2 WHEN 'PICKED_UP' THEN 3
                            WHEN 'DELIVERED' THEN 4 WHEN 'CANCELED' THEN 5 ELSE 0 END DESC,
                status DESC NULLS LAST, _ingested_at DESC, "offset" DESC
        ) AS rn
    FROM silver_orders
) WHERE rn = 1
