SELECT strftime({{ instant(order_date) }}, '%Y-%m') AS order_month, count(*) AS row_count,
       sum({{ cents(order_amount) }})::BIGINT AS amount_cents
FROM {{ changes/old_and_new_orders }}
WHERE is_new = coalesce(order_month IN ('2023-11', '2023-12'), false) GROUP BY order_month
