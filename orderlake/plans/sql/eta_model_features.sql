-- One ETA feature row per Silver row with the all-time load counts and on-time rate.
WITH
load AS (
    SELECT driver_id, count(order_id) AS n FROM silver_orders
    WHERE status IN ('ACCEPTED', 'PICKED_UP') GROUP BY driver_id
),
backlog AS (
    SELECT restaurant_id, count(order_id) AS n FROM silver_orders
    WHERE status IN ('CREATED', 'ACCEPTED') GROUP BY restaurant_id
),
history AS (
    SELECT order_id, restaurant_id,
        avg(CASE WHEN eta_minutes IS NULL THEN NULL WHEN eta_minutes <= 45 THEN 1 ELSE 0 END) OVER (
            PARTITION BY restaurant_id
            ORDER BY event_ts, order_id, kafka_ts, "partition", "offset"
            ROWS BETWEEN 49 PRECEDING AND 1 PRECEDING
        ) AS rate
    FROM silver_orders
    WHERE status = 'DELIVERED'
),
features AS (
    SELECT
        s.order_id, s.restaurant_id, s.driver_id, s.eta_minutes, s.event_ts, s.status,
        coalesce(l.n, 0)::BIGINT AS driver_active_orders,
        coalesce(b.n, 0)::BIGINT AS restaurant_open_orders,
        coalesce(h.rate, 0.8)::DOUBLE AS restaurant_on_time_rate_rolling
    FROM silver_orders s
    LEFT JOIN load l ON s.driver_id = l.driver_id
    LEFT JOIN backlog b ON s.restaurant_id = b.restaurant_id
    LEFT JOIN history h ON s.order_id = h.order_id AND s.restaurant_id = h.restaurant_id
)
SELECT order_id, restaurant_id, driver_id, eta_minutes, event_ts, driver_active_orders, restaurant_open_orders, restaurant_on_time_rate_rolling FROM features
