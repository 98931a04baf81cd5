-- Driver load and restaurant backlog just before each Silver row, from each order's state spans.
WITH states AS (
    SELECT order_id, event_ts, status, driver_id, restaurant_id FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id, event_ts
            ORDER BY CASE status WHEN 'CREATED' THEN 1 WHEN 'ACCEPTED' THEN 2 WHEN 'PICKED_UP' THEN 3
                                 WHEN 'DELIVERED' THEN 4 WHEN 'CANCELED' THEN 5 ELSE 0 END DESC,
                     status DESC NULLS LAST, _ingested_at DESC, "offset" DESC, "partition" DESC
        ) AS rn
        FROM silver_orders
        WHERE order_id IS NOT NULL AND event_ts IS NOT NULL
    ) WHERE rn = 1
),
spans AS (
    SELECT *, lead(event_ts) OVER (PARTITION BY order_id ORDER BY event_ts) AS until FROM states
),
drivers AS (
    SELECT q.driver_id, q.event_ts, count(*) AS n
    FROM (SELECT DISTINCT driver_id, event_ts FROM silver_orders WHERE driver_id IS NOT NULL) q
    JOIN spans s
        ON s.driver_id = q.driver_id AND s.status IN ('ACCEPTED', 'PICKED_UP')
        AND s.event_ts < q.event_ts AND (s.until IS NULL OR q.event_ts <= s.until)
    GROUP BY 1, 2
),
restaurants AS (
    SELECT q.restaurant_id, q.event_ts, count(*) AS n
    FROM (SELECT DISTINCT restaurant_id, event_ts FROM silver_orders WHERE restaurant_id IS NOT NULL) q
    JOIN spans s
        ON s.restaurant_id = q.restaurant_id AND s.status IN ('CREATED', 'ACCEPTED')
        AND s.event_ts < q.event_ts AND (s.until IS NULL OR q.event_ts <= s.until)
    GROUP BY 1, 2
)
SELECT r.order_id, r.status, r.restaurant_id, r.driver_id, r.event_ts,
       coalesce(d.n, 0)::BIGINT AS driver_active_orders,
       coalesce(t.n, 0)::BIGINT AS restaurant_open_orders
FROM silver_orders r
LEFT JOIN drivers d ON r.driver_id = d.driver_id AND r.event_ts = d.event_ts
LEFT JOIN restaurants t ON r.restaurant_id = t.restaurant_id AND r.event_ts = t.event_ts
