-- Every Silver row with its driver's all-time active rows; NULL keys never match.
WITH load AS (
    SELECT driver_id, count(order_id)::BIGINT AS driver_active_orders
    FROM silver_orders
    WHERE status IN ('ACCEPTED', 'PICKED_UP')
    GROUP BY driver_id
)
SELECT s.order_id, s.status, s.driver_id, s.event_ts, l.driver_active_orders
FROM silver_orders s
LEFT JOIN load l ON s.driver_id = l.driver_id
