SELECT order_id, status, order_status FROM {{ plans/project_order_with_label }}
