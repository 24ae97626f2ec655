SELECT order_day::VARCHAR AS order_date, sum(amount) AS order_total
FROM {{ plans/live_orders }} GROUP BY order_day
