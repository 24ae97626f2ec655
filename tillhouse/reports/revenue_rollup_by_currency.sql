SELECT currency_code AS currency, level, period_name, count(*) AS order_count,
       count(DISTINCT customer_id) AS buyer_count, sum(amount_cents)::BIGINT AS revenue_cents
FROM (
    SELECT *, unnest(['day', 'month', 'year', 'all']) AS level,
           unnest([order_day::VARCHAR, strftime(order_day, '%Y-%m'), strftime(order_day, '%Y'), 'all'])
               AS period_name
    FROM {{ plans/live_orders }} WHERE order_day IS NOT NULL
)
GROUP BY currency_code, level, period_name
