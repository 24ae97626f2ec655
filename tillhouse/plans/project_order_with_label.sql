SELECT raw_order.*, order_status
FROM raw_order LEFT JOIN order_status_lookup ON order_status_lookup_id = status
