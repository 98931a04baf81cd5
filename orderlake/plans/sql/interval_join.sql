-- Each Silver event with its restaurant's hourly windows holding it, both ends inclusive.
WITH hourly AS (
    SELECT
        restaurant_id,
        to_timestamp(epoch_us(event_ts) // 3600000000 * 3600) AS window_start,
        to_timestamp(epoch_us(event_ts) // 3600000000 * 3600 + 3600) AS window_end,
        (count(*) FILTER (WHERE status = 'CANCELED'))::DOUBLE / count(*) AS cancel_rate,
        avg(eta_minutes)::DOUBLE AS avg_eta_minutes
    FROM silver_orders
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT s.order_id, s.status, s.restaurant_id, s.event_ts, h.window_start, h.cancel_rate, h.avg_eta_minutes
FROM silver_orders s
LEFT JOIN hourly h
    ON s.restaurant_id = h.restaurant_id
    AND s.event_ts BETWEEN h.window_start AND h.window_end
