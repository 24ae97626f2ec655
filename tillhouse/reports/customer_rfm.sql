WITH buyer AS (
    SELECT customer_id, currency_code AS currency,
           (DATE '2024-01-15' - max(order_day))::INTEGER AS recency_days, count(*) AS order_count,
           coalesce(sum(amount_cents), 0)::BIGINT AS spend_cents
    FROM (SELECT DISTINCT * FROM {{ plans/live_orders }})
    WHERE customer_id IS NOT NULL AND order_day < DATE '2024-01-15' GROUP BY customer_id, currency_code
)
SELECT *,
       (1 + 5 * (rank() OVER (peers ORDER BY recency_days DESC) - 1) // count(*) OVER peers)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (peers ORDER BY order_count) - 1) // count(*) OVER peers)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (peers ORDER BY spend_cents) - 1) // count(*) OVER peers)::INTEGER AS m_score
FROM buyer WINDOW peers AS (PARTITION BY currency)
