-- The named hourly table after its new partitions were discovered: all hours.
SELECT
    restaurant_id,
    to_timestamp(epoch_us(event_ts) // 3600000000 * 3600) AS window_start,
    to_timestamp(epoch_us(event_ts) // 3600000000 * 3600 + 3600) AS window_end,
    count(*)::BIGINT AS order_count,
    avg(order_value_usd)::DOUBLE AS avg_order_value,
    (count(*) FILTER (WHERE status = 'CANCELED'))::BIGINT AS canceled_count,
    (count(*) FILTER (WHERE status = 'CANCELED'))::DOUBLE / count(*) AS cancel_rate,
    avg(eta_minutes)::DOUBLE AS avg_eta_minutes
FROM silver_orders
WHERE event_ts IS NOT NULL
GROUP BY 1, 2, 3
