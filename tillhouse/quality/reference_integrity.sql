-- States the links whose child table has rows.
WITH child AS (
    SELECT 'raw_order' AS child_table, 'customer_id' AS child_column, 'customer' AS parent,
           customer_id AS id FROM raw_order
    UNION ALL SELECT 'raw_order', 'address_id', 'address', address_id FROM raw_order
    UNION ALL SELECT 'raw_order', 'status', 'order status', status FROM raw_order
    UNION ALL SELECT 'raw_order_item', 'order_id', 'order', order_id FROM raw_order_item
    UNION ALL SELECT 'raw_order_item', 'product_id', 'product', product_id FROM raw_order_item
    UNION ALL SELECT 'raw_order_item', 'status', 'line status', status FROM raw_order_item
    UNION ALL SELECT 'raw_payment', 'order_id', 'order', order_id FROM raw_payment
    UNION ALL SELECT 'raw_payment', 'payment_method_id', 'method', payment_method_id FROM raw_payment
    UNION ALL SELECT 'raw_payment_method', 'customer_id', 'customer', customer_id FROM raw_payment_method
    UNION ALL SELECT 'raw_address', 'customer_id', 'customer', customer_id FROM raw_address
), known AS (
    SELECT 'customer' AS parent, customer_id AS id FROM raw_customer
    UNION SELECT 'address', address_id FROM raw_address
    UNION SELECT 'order', order_id FROM raw_order
    UNION SELECT 'product', product_id FROM raw_product
    UNION SELECT 'method', payment_method_id FROM raw_payment_method
    UNION SELECT 'order status', order_status_lookup_id FROM order_status_lookup
    UNION SELECT 'line status', order_item_status_lookup_id FROM order_item_status_lookup
)
SELECT child_table, child_column, count(*) AS row_count, count(*) - count(child.id) AS null_rows,
       count(child.id) - count(known.id) AS orphan_rows,
       count(DISTINCT child.id) - count(DISTINCT known.id) AS orphan_keys,
       (SELECT count(id) FROM known AS every WHERE every.parent = child.parent)
           - count(DISTINCT known.id) AS unused_keys
FROM child LEFT JOIN known ON known.parent = child.parent AND known.id = child.id
GROUP BY child_table, child_column, child.parent
