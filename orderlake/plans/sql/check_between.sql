-- Non-NULL amounts outside [0, 10000], NaN outside; passes at 0.
WITH m AS (
    SELECT count(*) FILTER (
        WHERE order_value_usd IS NOT NULL
          AND (isnan(order_value_usd) OR order_value_usd < 0 OR order_value_usd > 10000)
    ) AS outside
    FROM silver_orders
)
SELECT 'between:order_value_usd' AS check_name, outside = 0 AS passed, outside::DOUBLE AS measure,
       printf('%d values outside [0, 10000]', outside) AS detail
FROM m
