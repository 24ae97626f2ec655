SELECT order_item_id, product_id, product_name
FROM raw_order_item LEFT JOIN raw_product USING (product_id)
