-- All-time active-status rows with an order id, per driver (NULL a driver).
SELECT driver_id, count(order_id)::BIGINT AS driver_active_orders
FROM silver_orders
WHERE status IN ('ACCEPTED', 'PICKED_UP')
GROUP BY driver_id
