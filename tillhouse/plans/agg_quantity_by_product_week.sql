SELECT * FROM {{ plans/gold_product_weekly }}
