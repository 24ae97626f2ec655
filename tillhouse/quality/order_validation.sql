SELECT order_id, status_code, amount_cents, currency_code AS currency, ordered_at,
       nullif(concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'no_id' END,
           CASE WHEN count(order_id) OVER (PARTITION BY order_id) > 1 THEN 'repeated_id' END,
           CASE WHEN order_status_lookup_id IS NULL THEN 'bad_status' END,
           CASE WHEN amount_cents IS NULL THEN 'bad_amount' END,
           CASE WHEN regexp_full_match(currency_code, '[A-Z]{3}') IS NOT TRUE THEN 'bad_currency' END,
           CASE WHEN ordered_at IS NULL THEN 'bad_date' END,
           CASE WHEN ordered_at >= TIMESTAMP '2024-01-15' THEN 'future_date' END), '') AS problems
FROM {{ plans/typed_orders }} LEFT JOIN order_status_lookup ON order_status_lookup_id = status
