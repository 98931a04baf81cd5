-- Surplus Silver rows over distinct order ids, NULL being a value; passes at 0.
WITH m AS (SELECT count(*) - count(DISTINCT struct_pack(order_id)) AS surplus FROM silver_orders)
SELECT 'unique:order_id' AS check_name, surplus = 0 AS passed, surplus::DOUBLE AS measure,
       printf('%d surplus rows', surplus) AS detail
FROM m
