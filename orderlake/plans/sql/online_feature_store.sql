-- ETA features of every driver and restaurant as an event at 2025-06-12 00:00 UTC would see them.
WITH past AS (SELECT * FROM silver_orders WHERE event_ts < TIMESTAMPTZ '2025-06-12 00:00:00+00'),
states AS (
    SELECT * FROM past
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY event_ts DESC,
            CASE status WHEN 'CREATED' THEN 1 WHEN 'ACCEPTED' THEN 2 WHEN 'PICKED_UP' THEN 3
                        WHEN 'DELIVERED' THEN 4 WHEN 'CANCELED' THEN 5 ELSE 0 END DESC,
            status DESC NULLS LAST, _ingested_at DESC, "offset" DESC
    ) = 1
),
rates AS (
    SELECT restaurant_id, avg((eta_minutes <= 45)::INT) AS rate
    FROM (
        SELECT restaurant_id, eta_minutes FROM past WHERE status = 'DELIVERED'
        QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY event_ts DESC, order_id DESC) <= 49
    ) GROUP BY 1
),
hours AS (
    SELECT restaurant_id, count(*) FILTER (WHERE status = 'CANCELED') / count(*) AS cancel_rate, avg(eta_minutes) AS avg_eta
    FROM past GROUP BY restaurant_id, epoch_us(event_ts) // 3600000000
    QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY max(event_ts) DESC) = 1
)
SELECT 'restaurant' AS entity_type, p.restaurant_id AS entity_id,
    (SELECT count(*) FROM states s WHERE s.restaurant_id = p.restaurant_id AND s.status IN ('CREATED', 'ACCEPTED')) AS active_orders,
    coalesce(any_value(r.rate), 0.8) AS on_time_rate, any_value(h.cancel_rate) AS last_hour_cancel_rate,
    any_value(h.avg_eta) AS last_hour_avg_eta, max(p.event_ts) AS last_event_ts
FROM past p LEFT JOIN rates r USING (restaurant_id) LEFT JOIN hours h ON h.restaurant_id = p.restaurant_id
WHERE p.restaurant_id IS NOT NULL GROUP BY p.restaurant_id
UNION ALL
SELECT 'driver', driver_id,
    (SELECT count(*) FROM states s WHERE s.driver_id = p.driver_id AND s.status IN ('ACCEPTED', 'PICKED_UP')),
    NULL, NULL, NULL, max(event_ts)
FROM past p WHERE driver_id IS NOT NULL GROUP BY driver_id
