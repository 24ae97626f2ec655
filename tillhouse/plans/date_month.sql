SELECT order_id, order_date AS order_utc_date, month(written_date)::INTEGER AS order_month
FROM {{ plans/typed_orders }}
