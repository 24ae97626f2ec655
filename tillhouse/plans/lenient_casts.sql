SELECT order_id, status_code, amount, written_date, ordered_at FROM {{ plans/typed_orders }}
