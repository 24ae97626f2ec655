SELECT order_id, order_date AS order_utc_date, year(written_date)::INTEGER AS order_year
FROM {{ plans/typed_orders }}
