-- The distinct products of each live order.
SELECT DISTINCT order_id, product_id FROM raw_order_item
WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM {{ plans/live_orders }})
