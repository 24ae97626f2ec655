WITH top AS (
    SELECT order_year, order_month,
           row_number() OVER (PARTITION BY order_year, order_month ORDER BY sum(units) DESC,
                              product_id NULLS FIRST, product_name NULLS FIRST)::INTEGER AS place,
           product_id, product_name, sum(units) AS total_quantity
    FROM (SELECT *, {{ number(quantity) }} AS units FROM {{ plans/filter_status_label }})
    WHERE units IS NOT NULL AND order_year IS NOT NULL
    GROUP BY order_year, order_month, product_id, product_name QUALIFY place <= 10
)
SELECT now.*, past.place AS previous_place
FROM top AS now
LEFT JOIN top AS past
  ON past.order_year * 12 + past.order_month + 1 = now.order_year * 12 + now.order_month
 AND past.product_id IS NOT DISTINCT FROM now.product_id
 AND past.product_name IS NOT DISTINCT FROM now.product_name
