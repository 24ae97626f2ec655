SELECT *, concat_ws(',',
    CASE WHEN order_item_id IS NULL THEN 'no_id' END,
    CASE WHEN count(order_item_id) OVER (PARTITION BY order_item_id) > 1 THEN 'repeated_id' END,
    CASE WHEN (order_id IN (SELECT order_id FROM raw_order)) IS NOT TRUE THEN 'unknown_order' END,
    CASE WHEN (product_id IN (SELECT product_id FROM raw_product)) IS NOT TRUE
         THEN 'unknown_product' END,
    CASE WHEN (status IN (SELECT order_item_status_lookup_id FROM order_item_status_lookup)) IS NOT TRUE
         THEN 'bad_status' END,
    CASE WHEN ({{ number(quantity) }} > 0) IS NOT TRUE THEN 'bad_quantity' END) AS problems
FROM raw_order_item QUALIFY problems <> ''
