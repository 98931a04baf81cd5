-- Every Silver row, unchanged.
SELECT * FROM silver_orders
