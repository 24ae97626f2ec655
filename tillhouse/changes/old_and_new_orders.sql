-- The exported orders and the orders after their change feed, in one table.
SELECT *, false AS is_new FROM raw_order UNION ALL SELECT *, true FROM {{ changes/order_upsert }}
