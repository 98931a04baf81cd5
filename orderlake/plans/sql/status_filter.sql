-- Silver rows whose status is exactly ACCEPTED or PICKED_UP.
SELECT * FROM silver_orders WHERE status IN ('ACCEPTED', 'PICKED_UP')
