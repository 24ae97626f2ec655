SELECT product_id, product_name, sum({{ number(quantity) }}) AS total_quantity
FROM {{ plans/filter_status_label }} GROUP BY ALL
