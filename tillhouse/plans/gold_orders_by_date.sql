SELECT order_day::VARCHAR AS order_date, count(*) AS order_count
FROM {{ plans/live_orders }} GROUP BY order_day
