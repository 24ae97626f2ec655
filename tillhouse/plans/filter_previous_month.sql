SELECT * FROM {{ plans/filter_status_label }} WHERE order_month = 12
