WITH head AS (
    SELECT order_id, min(currency_code) AS currency FROM {{ plans/typed_orders }} GROUP BY order_id
), priced AS (
    SELECT order_item_id, order_id, product_id, {{ cents(unit_price) }} AS price_cents, currency
    FROM raw_order_item JOIN head USING (order_id)
    WHERE product_id IS NOT NULL AND currency IS NOT NULL
)
SELECT *, median(price_cents) OVER market AS usual_cents
FROM priced WINDOW market AS (PARTITION BY product_id, currency)
QUALIFY count(price_cents) OVER market >= 5
    AND (price_cents > 1.25 * usual_cents OR 1.25 * price_cents < usual_cents)
