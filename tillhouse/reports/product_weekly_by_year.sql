SELECT product_id, product_name, isoyear({{ written_date(order_utc_date) }})::INTEGER AS week_year,
       order_week, sum({{ number(quantity) }}) AS total_quantity,
       count(DISTINCT order_id) AS order_count
FROM {{ plans/filter_status_label }} GROUP BY ALL
