SELECT order_status, order_item_status, count(*) AS line_count,
       count(DISTINCT line.order_id) AS order_count, sum({{ number(quantity) }}) AS total_quantity
FROM raw_order_item AS line
LEFT JOIN raw_order AS head ON head.order_id = line.order_id
LEFT JOIN order_status_lookup ON order_status_lookup_id = head.status
LEFT JOIN order_item_status_lookup ON order_item_status_lookup_id = line.status
GROUP BY ALL
