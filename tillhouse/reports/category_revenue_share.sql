WITH head AS (SELECT DISTINCT * FROM {{ plans/live_orders }} WHERE order_day IS NOT NULL),
product AS (SELECT product_id, min(category) AS category FROM raw_product GROUP BY product_id),
summed AS (
    SELECT strftime(order_day, '%Y-%m') AS order_month, currency_code AS currency, category,
           count(*) AS line_count, sum(value)::BIGINT AS revenue_cents
    FROM {{ quality/valued_lines }} JOIN head USING (order_id) LEFT JOIN product USING (product_id)
    WHERE value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, revenue_cents / nullif(sum(revenue_cents) OVER (PARTITION BY order_month, currency), 0) AS share
FROM summed
