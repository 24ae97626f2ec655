SELECT * FROM {{ plans/silver_order_items }}
ORDER BY CASE WHEN order_id IN (SELECT order_id FROM raw_order) THEN order_id END NULLS FIRST,
         order_item_id NULLS FIRST
