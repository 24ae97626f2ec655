SELECT * FROM {{ plans/gold_orders_by_date }}
