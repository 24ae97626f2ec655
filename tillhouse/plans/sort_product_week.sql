SELECT * FROM {{ plans/gold_product_weekly }} ORDER BY product_id NULLS FIRST, order_week NULLS FIRST
