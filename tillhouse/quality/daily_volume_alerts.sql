WITH counted AS (SELECT order_day, count(*) AS orders FROM {{ plans/live_orders }} GROUP BY order_day),
calendar AS (
    SELECT unnest(range(min(order_day) - 56, DATE '2024-01-15', INTERVAL 1 DAY))::DATE AS order_day
    FROM counted
), judged AS (
    SELECT order_day, coalesce(orders, 0) AS order_count,
           median(coalesce(orders, 0)) OVER (PARTITION BY dayofweek(order_day) ORDER BY order_day
                                             ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS baseline
    FROM calendar LEFT JOIN counted USING (order_day)
)
SELECT *, CASE WHEN order_count > 2 * baseline THEN 'high'
               WHEN order_count < baseline / 2 THEN 'low' ELSE 'normal' END AS alert
FROM judged WHERE order_count > 0 OR baseline > 0
