-- Events of unfinished orders that no other event followed within 45 minutes.
WITH ordered AS (
    SELECT order_id, status, restaurant_id, driver_id, event_ts,
        lead(event_ts) OVER (
            PARTITION BY order_id
            ORDER BY event_ts,
                CASE status WHEN 'CREATED' THEN 1 WHEN 'ACCEPTED' THEN 2 WHEN 'PICKED_UP' THEN 3
                            WHEN 'DELIVERED' THEN 4 WHEN 'CANCELED' THEN 5 ELSE 0 END,
                status NULLS FIRST, _ingested_at, "offset"
        ) AS next_ts
    FROM silver_orders
)
SELECT order_id, status, restaurant_id, driver_id, event_ts AS stalled_since,
       event_ts + INTERVAL 45 MINUTES AS alert_at, next_ts AS resolved_at
FROM ordered
WHERE status IN ('CREATED', 'ACCEPTED', 'PICKED_UP')
  AND coalesce(next_ts, (SELECT max(event_ts) FROM silver_orders)) > event_ts + INTERVAL 45 MINUTES
