-- The five Silver checks at 2025-06-12 00:30 UTC, uniqueness on (order_id).
WITH m AS (
    SELECT
        count(*) FILTER (WHERE order_id IS NULL) AS order_nulls,
        count(*) FILTER (WHERE customer_id IS NULL) AS customer_nulls,
        count(*) - count(DISTINCT struct_pack(order_id)) AS surplus,
        count(*) FILTER (
            WHERE order_value_usd IS NOT NULL
              AND (isnan(order_value_usd) OR order_value_usd < 0 OR order_value_usd > 10000)
        ) AS outside,
        (epoch(TIMESTAMPTZ '2025-06-12 00:30:00+00')::BIGINT - floor(epoch(max(event_ts)))::BIGINT) / 60.0 AS lag
    FROM silver_orders
),
report AS (
    SELECT 1 AS pos, 'not_null:order_id' AS check_name, order_nulls = 0 AS passed, order_nulls::DOUBLE AS measure,
           printf('%d NULL rows', order_nulls) AS detail FROM m
    UNION ALL
    SELECT 2, 'not_null:customer_id', customer_nulls = 0, customer_nulls::DOUBLE,
           printf('%d NULL rows', customer_nulls) FROM m
    UNION ALL
    SELECT 3, 'unique:order_id', surplus = 0, surplus::DOUBLE, printf('%d surplus rows', surplus) FROM m
    UNION ALL
    SELECT 4, 'between:order_value_usd', outside = 0, outside::DOUBLE,
           printf('%d values outside [0, 10000]', outside) FROM m
    UNION ALL
    SELECT 5, 'freshness:event_ts', coalesce(lag <= 60, false), lag::DOUBLE,
           CASE WHEN lag IS NULL THEN 'no rows found' ELSE printf('lag %.2f min, limit 60 min', lag) END FROM m
)
SELECT check_name, passed, measure, detail FROM report ORDER BY pos
