-- Every message of the log once, unchanged.
SELECT * FROM order_messages
