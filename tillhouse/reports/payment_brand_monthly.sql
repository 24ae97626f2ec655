WITH method AS (
    SELECT payment_method_id, min(lower(trim(payment_method, ' '))) AS brand
    FROM raw_payment_method GROUP BY payment_method_id
), head AS (
    SELECT order_id, strftime(min(ordered_at), '%Y-%m') AS order_month, min(currency_code) AS currency
    FROM {{ plans/typed_orders }} GROUP BY order_id
)
SELECT brand, order_month, currency, count(*) AS attempts,
       count(*) FILTER (succeeded) AS successes, count(*) FILTER (NOT succeeded) AS failures,
       successes / nullif(successes + failures, 0) AS success_rate,
       coalesce(sum(amount_cents) FILTER (succeeded), 0)::BIGINT AS collected_cents
FROM {{ reports/typed_payments }}
LEFT JOIN method USING (payment_method_id) LEFT JOIN head USING (order_id)
GROUP BY brand, order_month, currency
