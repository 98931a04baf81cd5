-- Feature mart on first load: each order's latest feature row and its hour's metrics.
WITH
load AS (
    SELECT driver_id, count(order_id) AS n FROM silver_orders
    WHERE status IN ('ACCEPTED', 'PICKED_UP') GROUP BY driver_id
),
backlog AS (
    SELECT restaurant_id, count(order_id) AS n FROM silver_orders
    WHERE status IN ('CREATED', 'ACCEPTED') GROUP BY restaurant_id
),
history AS (
    SELECT order_id, restaurant_id,
        avg(CASE WHEN eta_minutes IS NULL THEN NULL WHEN eta_minutes <= 45 THEN 1 ELSE 0 END) OVER (
            PARTITION BY restaurant_id
            ORDER BY event_ts, order_id, kafka_ts, "partition", "offset"
            ROWS BETWEEN 49 PRECEDING AND 1 PRECEDING
        ) AS rate
    FROM silver_orders
    WHERE status = 'DELIVERED'
),
features AS (
    SELECT
        s.order_id, s.restaurant_id, s.driver_id, s.eta_minutes, s.event_ts, s.status,
        coalesce(l.n, 0)::BIGINT AS driver_active_orders,
        coalesce(b.n, 0)::BIGINT AS restaurant_open_orders,
        coalesce(h.rate, 0.8)::DOUBLE AS restaurant_on_time_rate_rolling
    FROM silver_orders s
    LEFT JOIN load l ON s.driver_id = l.driver_id
    LEFT JOIN backlog b ON s.restaurant_id = b.restaurant_id
    LEFT JOIN history h ON s.order_id = h.order_id AND s.restaurant_id = h.restaurant_id
),
hourly AS (
    SELECT
        restaurant_id,
        to_timestamp(epoch_us(event_ts) // 3600000000 * 3600) AS window_start,
        to_timestamp(epoch_us(event_ts) // 3600000000 * 3600 + 3600) AS window_end,
        count(*) AS order_count,
        (count(*) FILTER (WHERE status = 'CANCELED'))::DOUBLE / count(*) AS cancel_rate,
        avg(eta_minutes)::DOUBLE AS avg_eta_minutes
    FROM silver_orders
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 2, 3
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY event_ts DESC NULLS LAST,
                CASE status WHEN 'CREATED' THEN 1 WHEN 'ACCEPTED' THEN 2 WHEN 'PICKED_UP' THEN 3
                            WHEN 'DELIVERED' THEN 4 WHEN 'CANCELED' THEN 5 ELSE 0 END DESC,
                status DESC NULLS LAST,
                restaurant_id DESC NULLS LAST, driver_id DESC NULLS LAST, eta_minutes DESC NULLS LAST,
                driver_active_orders DESC, restaurant_open_orders DESC, restaurant_on_time_rate_rolling DESC
        ) AS rn
        FROM features
    ) WHERE rn = 1
),
mart AS (
    SELECT
        f.order_id, f.restaurant_id, f.driver_id, f.eta_minutes, f.driver_active_orders,
        f.restaurant_open_orders, f.restaurant_on_time_rate_rolling,
        h.cancel_rate AS restaurant_recent_cancel_rate, h.avg_eta_minutes AS restaurant_recent_avg_eta,
        f.event_ts
    FROM latest f
    LEFT JOIN hourly h
        ON f.restaurant_id = h.restaurant_id AND h.window_start <= f.event_ts AND f.event_ts < h.window_end
)
SELECT * FROM mart
