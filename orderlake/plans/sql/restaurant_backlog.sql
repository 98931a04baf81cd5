-- All-time open-status rows with an order id, per restaurant (NULL a restaurant).
SELECT restaurant_id, count(order_id)::BIGINT AS restaurant_open_orders
FROM silver_orders
WHERE status IN ('CREATED', 'ACCEPTED')
GROUP BY restaurant_id
