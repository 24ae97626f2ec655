WITH classed AS (
    SELECT order_day, amount_cents,
           CASE WHEN (order_status <> 'Canceled') IS NOT TRUE THEN 'unlabelled'
                WHEN order_id IN (SELECT order_id FROM raw_order_item) THEN 'reported'
                ELSE 'lineless' END AS class
    FROM {{ plans/live_orders }} LEFT JOIN order_status_lookup ON order_status_lookup_id = status
)
SELECT order_day, count(*) AS live_orders,
       count(*) FILTER (class = 'unlabelled') AS unlabelled_orders,
       count(*) FILTER (class = 'lineless') AS lineless_orders,
       count(*) FILTER (class = 'reported') AS reported_orders,
       coalesce(sum(amount_cents) FILTER (class <> 'reported'), 0)::BIGINT AS unreported_cents
FROM classed GROUP BY order_day
