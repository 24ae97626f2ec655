SELECT *, order_month = 12 AS is_last_month FROM {{ plans/date_month }}
