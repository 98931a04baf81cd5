-- Per restaurant and UTC day of delivery: delivered orders, late ones, late share, mean actual and quoted minutes.
WITH created AS (
    SELECT order_id, event_ts, eta_minutes FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id ORDER BY event_ts ASC, eta_minutes ASC NULLS FIRST
        ) AS rn
        FROM silver_orders
        WHERE status = 'CREATED' AND order_id IS NOT NULL
    ) WHERE rn = 1
),
delivered AS (
    SELECT order_id, event_ts, restaurant_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id ORDER BY event_ts DESC, restaurant_id DESC NULLS LAST
        ) AS rn
        FROM silver_orders
        WHERE status = 'DELIVERED' AND order_id IS NOT NULL
    ) WHERE rn = 1
),
orders AS (
    SELECT d.restaurant_id, d.event_ts AS delivered_ts, c.eta_minutes AS quoted,
           (epoch_us(d.event_ts) - epoch_us(c.event_ts)) / 60000000.0 AS minutes
    FROM created c JOIN delivered d USING (order_id)
    WHERE epoch_us(d.event_ts) >= epoch_us(c.event_ts)
)
SELECT
    restaurant_id,
    to_timestamp(epoch_us(delivered_ts) // 86400000000 * 86400) AS delivery_date,
    count(*)::BIGINT AS delivered_orders,
    (count(*) FILTER (WHERE minutes > quoted))::BIGINT AS late_orders,
    (count(*) FILTER (WHERE minutes > quoted))::DOUBLE / nullif(count(quoted), 0) AS late_share,
    avg(minutes)::DOUBLE AS avg_delivery_minutes,
    avg(quoted)::DOUBLE AS avg_quoted_eta
FROM orders
GROUP BY 1, 2
