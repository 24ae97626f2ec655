SELECT * FROM {{ plans/silver_order_items }} WHERE order_status <> 'Canceled'
