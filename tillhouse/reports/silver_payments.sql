SELECT payment_id, order_id, payment_method_id, payment.amount_cents, succeeded,
       lower(trim(payment_method, ' ')) AS brand, method.customer_id AS payer_id,
       head.customer_id AS buyer_id, order_status, currency, order_day,
       payer_id <> buyer_id AS other_payer
FROM {{ reports/typed_payments }} AS payment
LEFT JOIN (SELECT DISTINCT * FROM raw_payment_method) AS method USING (payment_method_id)
LEFT JOIN (SELECT DISTINCT * FROM {{ plans/typed_orders }}) AS head USING (order_id)
LEFT JOIN order_status_lookup ON order_status_lookup_id = head.status
