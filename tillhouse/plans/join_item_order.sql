SELECT order_item_id, order_id, order_amount, currency, order_date AS order_utc_date
FROM raw_order_item LEFT JOIN raw_order USING (order_id)
