-- Per restaurant and UTC hour: CANCELED rows, all rows and their ratio.
SELECT
    restaurant_id,
    to_timestamp(epoch_us(event_ts) // 3600000000 * 3600) AS window_start,
    (count(*) FILTER (WHERE status = 'CANCELED'))::BIGINT AS canceled_count,
    count(*)::BIGINT AS order_count,
    (count(*) FILTER (WHERE status = 'CANCELED'))::DOUBLE / count(*) AS cancel_rate
FROM silver_orders
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
