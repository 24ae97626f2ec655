WITH line AS (
    SELECT product_id, coalesce({{ number(quantity) }}, 0) AS units,
           CASE WHEN (order_id IN (SELECT order_id FROM raw_order)) IS NOT TRUE THEN 'orphan'
                WHEN order_id IN (SELECT order_id FROM {{ plans/typed_orders }} WHERE status_code = 2)
                    THEN 'order'
                WHEN {{ code(status) }} = 5 THEN 'line' ELSE 'net' END AS fate
    FROM raw_order_item
)
SELECT product_id, sum(units) AS ordered_units,
       sum(if(fate = 'orphan', units, 0)) AS orphan_units,
       sum(if(fate = 'order', units, 0)) AS order_canceled_units,
       sum(if(fate = 'line', units, 0)) AS line_canceled_units,
       sum(if(fate = 'net', units, 0)) AS net_units
FROM line GROUP BY product_id
