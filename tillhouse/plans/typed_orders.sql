-- Every raw order with its readings.
SELECT *,
       {{ code(status) }} AS status_code,
       {{ number(order_amount) }} AS amount,
       {{ cents(order_amount) }} AS amount_cents,
       upper(trim(currency, ' ')) AS currency_code,
       {{ written_date(order_date) }} AS written_date,
       {{ instant(order_date) }} AS ordered_at,
       ordered_at::DATE AS order_day
FROM raw_order
