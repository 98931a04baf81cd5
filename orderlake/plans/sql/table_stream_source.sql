-- Every Bronze row once, unchanged.
SELECT * FROM bronze_orders
