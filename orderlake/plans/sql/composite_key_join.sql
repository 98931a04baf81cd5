-- Every Silver row with the trailing on-time rate of its order's delivery at the same restaurant.
WITH history AS (
    SELECT order_id, restaurant_id,
        avg(CASE WHEN eta_minutes IS NULL THEN NULL WHEN eta_minutes <= 45 THEN 1 ELSE 0 END) OVER (
            PARTITION BY restaurant_id
            ORDER BY event_ts, order_id, kafka_ts, "partition", "offset"
            ROWS BETWEEN 49 PRECEDING AND 1 PRECEDING
        ) AS rate
    FROM silver_orders
    WHERE status = 'DELIVERED'
)
SELECT s.order_id, s.status, s.restaurant_id, s.event_ts, h.rate::DOUBLE AS restaurant_on_time_rate_rolling
FROM silver_orders s
LEFT JOIN history h ON s.order_id = h.order_id AND s.restaurant_id = h.restaurant_id
