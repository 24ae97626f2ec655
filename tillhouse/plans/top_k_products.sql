SELECT * FROM {{ plans/agg_quantity_by_product }}
ORDER BY total_quantity DESC NULLS LAST, product_id NULLS FIRST, product_name NULLS FIRST LIMIT 10
