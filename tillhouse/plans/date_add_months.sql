SELECT order_id, order_date AS order_utc_date, written_date,
       (written_date - INTERVAL 1 MONTH)::DATE AS month_before
FROM {{ plans/typed_orders }}
