-- Minutes from the latest event time to 2025-06-12 00:30 UTC, whole seconds; passes within 60.
WITH m AS (
    SELECT (epoch(TIMESTAMPTZ '2025-06-12 00:30:00+00')::BIGINT - floor(epoch(max(event_ts)))::BIGINT) / 60.0 AS lag
    FROM silver_orders
)
SELECT 'freshness:event_ts' AS check_name, coalesce(lag <= 60, false) AS passed, lag::DOUBLE AS measure,
       CASE WHEN lag IS NULL THEN 'no rows found' ELSE printf('lag %.2f min, limit 60 min', lag) END AS detail
FROM m
