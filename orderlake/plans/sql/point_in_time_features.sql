-- Per Silver row: on-time share of the restaurant's latest 49 earlier deliveries, and its last closed hour.
WITH delivered AS (
    SELECT restaurant_id, event_ts,
        CASE WHEN eta_minutes IS NULL THEN NULL WHEN eta_minutes <= 45 THEN 1 ELSE 0 END AS flag,
        row_number() OVER (PARTITION BY restaurant_id ORDER BY event_ts, order_id) AS seq
    FROM silver_orders
    WHERE status = 'DELIVERED' AND restaurant_id IS NOT NULL AND event_ts IS NOT NULL
),
asks AS (
    SELECT DISTINCT restaurant_id, event_ts FROM silver_orders
    WHERE restaurant_id IS NOT NULL AND event_ts IS NOT NULL
),
counted AS (
    SELECT a.restaurant_id, a.event_ts, count(d.seq) AS k
    FROM asks a LEFT JOIN delivered d ON d.restaurant_id = a.restaurant_id AND d.event_ts < a.event_ts
    GROUP BY 1, 2
),
rates AS (
    SELECT c.restaurant_id, c.event_ts, avg(d.flag) AS rate
    FROM counted c
    LEFT JOIN delivered d ON d.restaurant_id = c.restaurant_id AND d.seq BETWEEN c.k - 48 AND c.k
    GROUP BY 1, 2
),
hourly AS (
    SELECT
        restaurant_id,
        to_timestamp(epoch_us(event_ts) // 3600000000 * 3600 + 3600) AS window_end,
        (count(*) FILTER (WHERE status = 'CANCELED'))::DOUBLE / count(*) AS cancel_rate,
        avg(eta_minutes)::DOUBLE AS avg_eta_minutes
    FROM silver_orders
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 2
),
closed AS (
    SELECT a.restaurant_id, a.event_ts, h.cancel_rate, h.avg_eta_minutes
    FROM asks a ASOF LEFT JOIN hourly h ON a.restaurant_id = h.restaurant_id AND a.event_ts >= h.window_end
)
SELECT s.order_id, s.status, s.restaurant_id, s.event_ts,
       coalesce(r.rate, 0.8)::DOUBLE AS on_time_rate,
       c.cancel_rate AS last_hour_cancel_rate,
       c.avg_eta_minutes AS last_hour_avg_eta
FROM silver_orders s
LEFT JOIN rates r ON s.restaurant_id = r.restaurant_id AND s.event_ts = r.event_ts
LEFT JOIN closed c ON s.restaurant_id = c.restaurant_id AND s.event_ts = c.event_ts
