SELECT order_day::VARCHAR AS order_date, count(*) AS order_count, sum(amount) AS order_total
FROM {{ plans/live_orders }} GROUP BY order_day ORDER BY order_day DESC NULLS LAST
