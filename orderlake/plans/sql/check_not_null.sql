-- NULL customer ids of Bronze; passes at 0.
SELECT
    'not_null:customer_id' AS check_name,
    count(*) FILTER (WHERE customer_id IS NULL) = 0 AS passed,
    (count(*) FILTER (WHERE customer_id IS NULL))::DOUBLE AS measure,
    printf('%d NULL rows', count(*) FILTER (WHERE customer_id IS NULL)) AS detail
FROM bronze_orders
