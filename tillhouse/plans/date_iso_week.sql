SELECT order_id, order_date AS order_utc_date, week(written_date)::INTEGER AS order_week
FROM {{ plans/typed_orders }}
