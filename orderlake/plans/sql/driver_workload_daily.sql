-- Drivers' work per UTC day: an order is worked on from an active status until its next event.
WITH steps AS (
    SELECT order_id, driver_id, status, event_ts AS s, lead(event_ts) OVER (
        PARTITION BY order_id
        ORDER BY event_ts,
            CASE status WHEN 'CREATED' THEN 1 WHEN 'ACCEPTED' THEN 2 WHEN 'PICKED_UP' THEN 3
                        WHEN 'DELIVERED' THEN 4 WHEN 'CANCELED' THEN 5 ELSE 0 END,
            status NULLS FIRST, _ingested_at, "offset", driver_id NULLS FIRST
    ) AS e
    FROM silver_orders WHERE order_id NOT IN ('', '00000000-0000-0000-0000-000000000000')
), work AS (
    SELECT driver_id, order_id, day_start, greatest(s, day_start) AS s, least(e, day_start + INTERVAL 1 DAY) AS e
    FROM (
        SELECT *, unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS day_start
        FROM steps WHERE status IN ('ACCEPTED', 'PICKED_UP') AND driver_id IS NOT NULL AND e > s
    ) WHERE e > day_start
), instants AS (
    SELECT DISTINCT driver_id, day_start, t FROM (
        SELECT driver_id, day_start, s AS t FROM work UNION ALL SELECT driver_id, day_start, e FROM work
    )
), spans AS (
    SELECT *, lead(t) OVER (PARTITION BY driver_id, day_start ORDER BY t) AS u FROM instants
), busy AS (
    SELECT driver_id, day_start, sum(epoch_us(u) - epoch_us(t)) / 60000000.0 AS busy_minutes, max(n) AS most_at_once
    FROM (
        SELECT p.driver_id, p.day_start, t, u, count(*) AS n FROM spans p
        JOIN work w ON w.driver_id = p.driver_id AND w.day_start = p.day_start AND w.s <= p.t AND w.e > p.t
        GROUP BY ALL
    ) GROUP BY ALL
)
SELECT driver_id, day_start, count(DISTINCT order_id) AS orders, any_value(busy_minutes) AS busy_minutes,
    sum(epoch_us(e) - epoch_us(s)) / 60000000.0 AS order_minutes, any_value(most_at_once) AS most_at_once
FROM work JOIN busy USING (driver_id, day_start) GROUP BY ALL
