WITH head AS (
    SELECT order_id, max(amount_cents) AS amount, min(currency_code) AS currency
    FROM {{ plans/typed_orders }} GROUP BY order_id
), line AS (
    SELECT order_item_id, order_id, product_id,
           greatest(round({{ decimal(quantity) }} * {{ cents(unit_price) }}::DECIMAL(14, 0)), 0)::BIGINT
               AS weight_cents
    FROM (SELECT DISTINCT * FROM raw_order_item)
), claim AS (
    SELECT *, CASE WHEN max(weight_cents) OVER (PARTITION BY order_id) > 0 THEN weight_cents ELSE 1 END
                  AS weight
    FROM line LEFT JOIN head USING (order_id)
), part AS (
    SELECT *, abs(amount)::HUGEINT * weight // sum(weight) OVER (PARTITION BY order_id) AS share,
           abs(amount)::HUGEINT * weight % sum(weight) OVER (PARTITION BY order_id) AS remainder
    FROM claim
)
SELECT order_item_id, order_id, product_id, currency, weight_cents,
       (sign(amount) * (share + (
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY remainder DESC, order_item_id NULLS FIRST, product_id NULLS FIRST, weight_cents
           ) <= abs(amount) - sum(share) OVER (PARTITION BY order_id)
       )::INTEGER))::BIGINT AS allocated_cents
FROM part
