-- The silver rows of the tables `source_line` and `source_order`, which the caller names.
SELECT line.order_id, order_label.order_status, head.order_amount, head.currency,
       line.order_item_id, line_label.order_item_status, line.product_id, product.product_name,
       line.quantity,
       strftime({{ instant(head.order_date) }}, '%Y-%m-%d') AS order_date,
       head.order_date AS order_utc_date,
       year({{ written_date(head.order_date) }})::INTEGER AS order_year,
       month({{ written_date(head.order_date) }})::INTEGER AS order_month,
       week({{ written_date(head.order_date) }})::INTEGER AS order_week
FROM source_line AS line
LEFT JOIN source_order AS head ON head.order_id = line.order_id
LEFT JOIN order_status_lookup AS order_label ON order_status_lookup_id = head.status
LEFT JOIN raw_product AS product ON product.product_id = line.product_id
LEFT JOIN order_item_status_lookup AS line_label ON order_item_status_lookup_id = line.status
