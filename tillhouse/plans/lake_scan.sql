SELECT * FROM raw_order_item
