-- Per restaurant and UTC hour: rows with an order id, mean amount, mean ETA.
SELECT
    restaurant_id,
    to_timestamp(epoch_us(event_ts) // 3600000000 * 3600) AS window_start,
    to_timestamp(epoch_us(event_ts) // 3600000000 * 3600 + 3600) AS window_end,
    count(order_id)::BIGINT AS order_count,
    avg(order_value_usd)::DOUBLE AS avg_order_value,
    avg(eta_minutes)::DOUBLE AS avg_eta_minutes
FROM silver_orders
WHERE event_ts IS NOT NULL
GROUP BY 1, 2, 3
