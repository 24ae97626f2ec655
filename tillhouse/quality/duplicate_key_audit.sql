WITH record AS (
    SELECT 'raw_address' AS table_name, [*COLUMNS(*)] AS cells,
           'address_id,customer_id,street,city,postal_code,country' AS names FROM raw_address
    UNION ALL SELECT 'raw_customer', [*COLUMNS(*)],
           'customer_id,customer_name,email,phone,signup_date' FROM raw_customer
    UNION ALL SELECT 'raw_order', [*COLUMNS(*)],
           'order_id,customer_id,address_id,status,order_amount,currency,order_date' FROM raw_order
    UNION ALL SELECT 'raw_order_item', [*COLUMNS(*)],
           'order_item_id,order_id,product_id,quantity,unit_price,status' FROM raw_order_item
    UNION ALL SELECT 'raw_payment', [*COLUMNS(*)],
           'payment_id,payment_method_id,order_id,amount,success' FROM raw_payment
    UNION ALL SELECT 'raw_payment_method', [*COLUMNS(*)],
           'payment_method_id,customer_id,payment_method,is_default,is_active' FROM raw_payment_method
    UNION ALL SELECT 'raw_product', [*COLUMNS(*)],
           'product_id,product_name,category,description' FROM raw_product
), repeated AS (
    SELECT table_name, cells[1] AS key_value, string_split(names, ',') AS column_names,
           count(*) AS row_count, list(DISTINCT cells) AS versions
    FROM record WHERE cells[1] IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT table_name, key_value, row_count, len(versions) AS version_count,
       nullif(array_to_string([
           column_names[i] FOR i IN generate_series(1, len(column_names))
           IF list_bool_or([v[i] IS DISTINCT FROM versions[1][i] FOR v IN versions])
       ], ','), '') AS differing_columns
FROM repeated
