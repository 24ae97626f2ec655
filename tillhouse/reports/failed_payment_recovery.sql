WITH head AS (
    SELECT order_id, strftime(min(ordered_at), '%Y-%m') AS order_month, min(currency_code) AS currency
    FROM {{ plans/typed_orders }} GROUP BY order_id
)
SELECT order_month, currency, count(*) AS failed_orders,
       count(*) FILTER (state IN ('settled', 'overpaid')) AS recovered_orders,
       recovered_orders / failed_orders AS recovery_rate,
       coalesce(sum(due_cents - paid_cents) FILTER (paid_cents < due_cents), 0)::BIGINT AS lost_cents
FROM {{ reports/order_payment_balance }} JOIN head USING (order_id)
WHERE due_cents > 0
  AND order_id IN (SELECT order_id FROM {{ reports/typed_payments }} WHERE NOT succeeded)
GROUP BY order_month, currency
