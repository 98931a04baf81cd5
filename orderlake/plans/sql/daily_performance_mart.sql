-- Daily restaurant performance rolled up from the hourly metrics with order_count > 0.
WITH hourly AS (
    SELECT
        restaurant_id,
        epoch_us(event_ts) // 3600000000 * 3600 AS hour_s,
        count(*) AS order_count,
        count(*) FILTER (WHERE status = 'CANCELED') AS canceled_count,
        avg(order_value_usd) AS avg_order_value,
        avg(eta_minutes) AS avg_eta_minutes
    FROM silver_orders
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    restaurant_id,
    to_timestamp(hour_s // 86400 * 86400) AS order_date,
    sum(order_count)::BIGINT AS total_orders,
    sum(canceled_count)::BIGINT AS total_canceled,
    round((sum(canceled_count)::DOUBLE / nullif(sum(order_count), 0))::DECIMAL(38, 12), 4)::DOUBLE AS cancel_rate,
    round(avg(avg_order_value)::DECIMAL(38, 12), 2)::DOUBLE AS avg_order_value,
    round(avg(avg_eta_minutes)::DECIMAL(38, 12), 1)::DOUBLE AS avg_eta_minutes
FROM hourly
WHERE order_count > 0
GROUP BY 1, 2
