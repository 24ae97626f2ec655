WITH place AS (
    SELECT address_id, upper(trim(country, ' ')) AS country, upper(trim(city, ' ')) AS city
    FROM raw_address
), destination AS (
    SELECT DISTINCT ON (address_id) * FROM place ORDER BY country NULLS LAST, city NULLS LAST
)
SELECT country, city, currency_code AS currency, count(*) AS order_count,
       count(DISTINCT customer_id) AS buyer_count, sum(amount_cents)::BIGINT AS revenue_cents
FROM {{ plans/live_orders }} LEFT JOIN destination USING (address_id)
GROUP BY country, city, currency_code
