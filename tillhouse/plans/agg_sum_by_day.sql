SELECT * FROM {{ plans/gold_order_total_by_date }}
