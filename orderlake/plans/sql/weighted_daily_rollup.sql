-- Daily restaurant performance with averages over all of the day's rows.
SELECT
    restaurant_id,
    to_timestamp(epoch_us(event_ts) // 86400000000 * 86400) AS order_date,
    count(*)::BIGINT AS total_orders,
    (count(*) FILTER (WHERE status = 'CANCELED'))::BIGINT AS total_canceled,
    round(((count(*) FILTER (WHERE status = 'CANCELED'))::DOUBLE / count(*))::DECIMAL(38, 12), 4)::DOUBLE AS cancel_rate,
    round(avg(order_value_usd)::DECIMAL(38, 12), 2)::DOUBLE AS avg_order_value,
    round(avg(eta_minutes)::DECIMAL(38, 12), 1)::DOUBLE AS avg_eta_minutes
FROM silver_orders
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
