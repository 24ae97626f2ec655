WITH sold AS (
    SELECT order_id FROM {{ plans/project_order_with_label }} WHERE order_status <> 'Canceled'
), counted AS (
    SELECT 1 AS stage, product_id, quantity
    FROM (SELECT DISTINCT * FROM raw_order_item) SEMI JOIN sold USING (order_id)
    UNION ALL SELECT 2, product_id, quantity FROM raw_order_item SEMI JOIN sold USING (order_id)
    UNION ALL SELECT 3, product_id, quantity FROM raw_order_item JOIN sold USING (order_id)
    UNION ALL SELECT 4, product_id, quantity FROM {{ plans/filter_status_label }}
)
SELECT product_id, sum(units) FILTER (stage = 4) AS reported_units,
       sum(units) FILTER (stage = 1) AS single_units,
       sum(units) FILTER (stage = 2) - single_units AS from_repeated_lines,
       sum(units) FILTER (stage = 3) - sum(units) FILTER (stage = 2) AS from_repeated_orders,
       reported_units - sum(units) FILTER (stage = 3) AS from_repeated_products
FROM (SELECT *, {{ number(quantity) }} AS units FROM counted)
GROUP BY product_id HAVING count(*) FILTER (stage = 4) > count(*) FILTER (stage = 1)
