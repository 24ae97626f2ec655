-- One row per cell of the seven raw tables. An empty table does not show up here.
SELECT 'raw_address' AS table_name, *
FROM raw_address UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_customer', *
FROM raw_customer UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_order', *
FROM raw_order UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_order_item', *
FROM raw_order_item UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_payment', *
FROM raw_payment UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_payment_method', *
FROM raw_payment_method UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'raw_product', *
FROM raw_product UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
