SELECT 'orderByDate' AS report, order_date, NULL::VARCHAR AS product_id,
       NULL::VARCHAR AS product_name, NULL::INTEGER AS order_week, order_count::DOUBLE AS measure
FROM {{ plans/gold_orders_by_date }}
UNION ALL
SELECT 'orderTotalByDate', order_date, NULL, NULL, NULL, order_total
FROM {{ plans/gold_order_total_by_date }}
UNION ALL
SELECT 'ordersByProductPerWeek', NULL, product_id, product_name, order_week, total_quantity
FROM {{ plans/gold_product_weekly }}
UNION ALL
SELECT 'mostSoldProductLastMonth', NULL, product_id, product_name, NULL, total_quantity
FROM {{ plans/gold_top_products_last_month }}
