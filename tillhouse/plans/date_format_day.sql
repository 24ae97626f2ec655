SELECT order_id, order_date AS order_utc_date, order_day::VARCHAR AS order_date
FROM {{ plans/typed_orders }}
