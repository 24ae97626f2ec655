SELECT product_id, product_name, sum({{ number(quantity) }}) AS total_quantity
FROM {{ plans/filter_previous_month }} GROUP BY ALL
ORDER BY total_quantity DESC NULLS LAST, product_id NULLS FIRST, product_name NULLS FIRST LIMIT 10
