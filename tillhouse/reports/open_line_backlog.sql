WITH head AS (
    SELECT order_id, min(order_day) AS first_day FROM {{ plans/live_orders }} GROUP BY order_id
)
SELECT {{ code(status) }} AS status_code,
       list_max([band FOR band IN [0, 3, 7, 14, 30, 90] IF band <= DATE '2024-01-15' - first_day])
           AS min_age_days,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum({{ number(quantity) }}) AS units, min(first_day) AS oldest_order_day
FROM (SELECT DISTINCT * FROM raw_order_item) JOIN head USING (order_id)
WHERE status_code BETWEEN 1 AND 4 GROUP BY 1, 2
