SELECT strftime({{ instant(order_date) }}, '%Y-%m-%d') AS order_date,
       count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count,
       coalesce(sum({{ cents(order_amount) }}) FILTER (NOT is_new), 0)::BIGINT AS old_cents,
       coalesce(sum({{ cents(order_amount) }}) FILTER (is_new), 0)::BIGINT AS new_cents
FROM {{ changes/old_and_new_orders }} WHERE {{ code(status) }} <> 2
GROUP BY 1 HAVING old_count <> new_count OR old_cents <> new_cents
