SELECT 'gold' AS dataset, 'orderbydate' AS table_name, 'order_date,order_count' AS column_names,
       count(*) AS row_count
FROM {{ plans/gold_orders_by_date }}
UNION ALL
SELECT 'gold', 'ordertotalbydate', 'order_date,order_total', count(*)
FROM {{ plans/gold_order_total_by_date }}
UNION ALL
SELECT 'gold', 'ordersbyproductperweek', 'product_id,product_name,order_week,total_quantity', count(*)
FROM {{ plans/gold_product_weekly }}
UNION ALL
SELECT 'gold', 'mostsoldproductlastmonth', 'product_id,product_name,total_quantity', count(*)
FROM {{ plans/gold_top_products_last_month }}
UNION ALL
SELECT 'silver', 'order_item_silver',
       'order_id,order_status,order_amount,currency,order_item_id,order_item_status,product_id,'
       || 'product_name,quantity,order_date,order_utc_date,order_year,order_month,order_week',
       count(*)
FROM {{ plans/silver_order_items }}
