WITH daily AS (
    SELECT currency_code AS currency, order_day, count(*) AS order_count,
           coalesce(sum(amount_cents), 0)::BIGINT AS day_cents
    FROM {{ plans/live_orders }} WHERE order_day IS NOT NULL GROUP BY currency_code, order_day
)
SELECT now.currency, now.order_day, now.order_count, now.day_cents,
       sum(past.day_cents) FILTER (now.order_day - past.order_day < 7)::BIGINT AS cents_7d,
       sum(past.day_cents) FILTER (now.order_day - past.order_day < 28)::BIGINT AS cents_28d,
       sum(past.day_cents) FILTER (year(now.order_day) = year(past.order_day))::BIGINT AS cents_ytd,
       coalesce(sum(past.day_cents) FILTER (now.order_day - past.order_day = 364), 0)::BIGINT
           AS cents_year_ago
FROM daily AS now
JOIN daily AS past ON past.currency IS NOT DISTINCT FROM now.currency
                  AND past.order_day BETWEEN now.order_day - 366 AND now.order_day
GROUP BY ALL
