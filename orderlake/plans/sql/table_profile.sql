-- Row count, distinct and NULL order ids, latest event time of Silver.
SELECT
    count(*)::BIGINT AS row_count,
    count(DISTINCT order_id)::BIGINT AS distinct_order_ids,
    (count(*) FILTER (WHERE order_id IS NULL))::BIGINT AS null_order_ids,
    max(event_ts) AS max_event_ts
FROM silver_orders
