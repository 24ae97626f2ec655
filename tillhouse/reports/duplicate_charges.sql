WITH due AS (
    SELECT order_id, max(amount_cents) AS due_cents FROM {{ plans/typed_orders }} GROUP BY order_id
)
SELECT order_id, payment_method_id, amount_cents, count(DISTINCT payment_id) AS charge_count,
       min(payment_id) AS first_payment_id, charge_count * amount_cents > due_cents AS exceeds_order
FROM {{ reports/typed_payments }} LEFT JOIN due USING (order_id)
WHERE succeeded AND amount_cents > 0 AND order_id IS NOT NULL AND payment_method_id IS NOT NULL
GROUP BY order_id, payment_method_id, amount_cents, due_cents HAVING charge_count > 1
