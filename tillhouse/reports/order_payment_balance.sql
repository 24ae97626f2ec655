WITH due AS (
    SELECT order_id, CASE WHEN bool_or(status_code = 2) THEN 0 ELSE max(amount_cents) END AS due_cents
    FROM {{ plans/typed_orders }} GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS payments, sum(amount_cents)::BIGINT AS total
    FROM {{ reports/typed_payments }} WHERE succeeded AND amount_cents IS NOT NULL GROUP BY order_id
)
SELECT order_id, due_cents, coalesce(payments, 0) AS payment_count, coalesce(total, 0) AS paid_cents,
       CASE WHEN due.order_id IS NULL THEN 'no_order' WHEN due_cents IS NULL THEN 'unreadable'
            WHEN paid_cents = due_cents THEN 'settled' WHEN paid_cents > due_cents THEN 'overpaid'
            WHEN payment_count = 0 THEN 'unpaid' ELSE 'underpaid' END AS state
FROM due FULL JOIN paid USING (order_id) WHERE order_id IS NOT NULL
