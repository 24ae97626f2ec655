SELECT nullif(regexp_replace(COLUMNS(* EXCLUDE (order_year, order_month, order_week)),
                             '^[\x00- ]+|[\x00- ]+$', '', 'g'), '') AS "\0",
       order_year, order_month, order_week
FROM {{ plans/silver_order_items }}
