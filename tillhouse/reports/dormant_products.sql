WITH sale AS (
    SELECT product_id, order_day FROM raw_order_item JOIN {{ plans/live_orders }} USING (order_id)
    WHERE order_day < DATE '2024-01-15'
)
SELECT product_id, min(product_name) AS product_name, max(order_day) AS last_sold_day,
       (DATE '2024-01-15' - last_sold_day)::INTEGER AS idle_days
FROM raw_product LEFT JOIN sale USING (product_id) WHERE product_id IS NOT NULL
GROUP BY product_id HAVING (last_sold_day >= DATE '2023-10-17') IS NOT TRUE
