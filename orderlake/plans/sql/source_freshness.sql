-- Pass, warn or error for the two Gold tables at 2025-06-12 00:30 UTC.
WITH ages AS (
    SELECT 'eta_model_features' AS source_name, max(event_ts) AS max_loaded_at, 30 AS warn, 120 AS err
    FROM silver_orders
    UNION ALL
    SELECT 'restaurant_ops_metrics', to_timestamp(max(epoch_us(event_ts) // 3600000000 * 3600 + 3600)), 90, 240
    FROM silver_orders WHERE event_ts IS NOT NULL
)
SELECT source_name, max_loaded_at,
       (epoch_us(TIMESTAMPTZ '2025-06-12 00:30:00+00') - epoch_us(max_loaded_at)) / 60000000.0 AS age_minutes,
       CASE
           WHEN max_loaded_at IS NULL THEN 'error'
           WHEN (epoch_us(TIMESTAMPTZ '2025-06-12 00:30:00+00') - epoch_us(max_loaded_at)) / 60000000.0 <= warn THEN 'pass'
           WHEN (epoch_us(TIMESTAMPTZ '2025-06-12 00:30:00+00') - epoch_us(max_loaded_at)) / 60000000.0 <= err THEN 'warn'
           ELSE 'error'
       END AS status
FROM ages
