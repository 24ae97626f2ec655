WITH live AS {{ plans/live_orders }},
rhythm AS (
    SELECT customer_id, min(order_day) AS first_order_day, max(order_day) AS last_order_day,
           median(gap) AS median_gap_days
    FROM (SELECT *, order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS gap
          FROM (SELECT DISTINCT customer_id, order_day FROM live WHERE order_day IS NOT NULL))
    GROUP BY customer_id
), person AS (
    SELECT customer_id AS id, min(customer_name) AS customer_name
    FROM raw_customer WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT id AS customer_id, customer_name,
       (SELECT count(DISTINCT address_id) FROM raw_address WHERE customer_id = id) AS address_count,
       (SELECT count(DISTINCT payment_method_id) FROM raw_payment_method WHERE customer_id = id)
           AS method_count,
       (SELECT count(DISTINCT order_id) FROM live WHERE customer_id = id) AS order_count,
       (SELECT count(DISTINCT product_id) FROM live JOIN raw_order_item USING (order_id)
        WHERE customer_id = id) AS product_count,
       (SELECT count(DISTINCT payment_id) FROM raw_payment JOIN raw_payment_method USING (payment_method_id)
        WHERE customer_id = id AND NOT {{ flag(success) }}) AS failed_payments,
       first_order_day, last_order_day, median_gap_days
FROM person LEFT JOIN rhythm ON rhythm.customer_id = id
