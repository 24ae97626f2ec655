WITH stay AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_item_change WHERE op <> 'D')
    JOIN order_item_status_lookup ON order_item_status_lookup_id = status
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY order_item_id ORDER BY changed_at, change_id)
), moved AS (
    SELECT status AS from_status, lead(status) OVER life AS to_status,
           order_item_status AS from_label, lead(order_item_status) OVER life AS to_label,
           (lead(epoch_us(changed_at)) OVER life - epoch_us(changed_at)) / 1e6 AS duration
    FROM stay WINDOW life AS (PARTITION BY order_item_id ORDER BY changed_at, change_id)
)
SELECT from_status, to_status, from_label, to_label, count(*) AS move_count,
       avg(duration) AS mean_seconds, quantile_cont(duration, 0.5) AS median_seconds,
       quantile_cont(duration, 0.9) AS p90_seconds
FROM moved WHERE to_status IS NOT NULL GROUP BY ALL
