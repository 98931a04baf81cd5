-- Per delivery: on-time share of the restaurant's 49 previous deliveries.
SELECT
    order_id,
    restaurant_id,
    event_ts,
    avg(CASE WHEN eta_minutes IS NULL THEN NULL WHEN eta_minutes <= 45 THEN 1 ELSE 0 END) OVER (
        PARTITION BY restaurant_id
        ORDER BY event_ts, order_id, kafka_ts, "partition", "offset"
        ROWS BETWEEN 49 PRECEDING AND 1 PRECEDING
    )::DOUBLE AS restaurant_on_time_rate_rolling
FROM silver_orders
WHERE status = 'DELIVERED'
