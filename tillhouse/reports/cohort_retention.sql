WITH activity AS (
    SELECT customer_id, order_day,
           date_trunc('month', min(order_day) OVER (PARTITION BY customer_id)) AS cohort
    FROM {{ plans/live_orders }} WHERE customer_id IS NOT NULL AND order_day IS NOT NULL
), sized AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, order_day)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM activity JOIN sized USING (cohort) GROUP BY cohort, months_since, cohort_size
