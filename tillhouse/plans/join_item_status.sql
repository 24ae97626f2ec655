SELECT order_item_id, status, order_item_status
FROM raw_order_item LEFT JOIN order_item_status_lookup ON order_item_status_lookup_id = status
