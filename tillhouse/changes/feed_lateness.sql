WITH delivery AS (
    SELECT 'order_change' AS feed, order_id AS id, change_id, changed_at, received_at FROM order_change
    UNION ALL
    SELECT 'order_item_change', order_item_id, change_id, changed_at, received_at FROM order_item_change
), judged AS (
    SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay,
           EXISTS (SELECT 1 FROM delivery AS rival
                   WHERE rival.feed = own.feed AND rival.id = own.id
                     AND rival.changed_at > own.changed_at AND rival.received_at < own.received_at)
               AS overtaken
    FROM delivery AS own
)
SELECT feed, {{ utc(changed_at) }}::DATE AS change_day, count(DISTINCT change_id) AS change_count,
       count(*) - change_count AS repeat_count,
       count(DISTINCT change_id) FILTER (delay > 3600) AS late_count,
       count(DISTINCT change_id) FILTER (overtaken) AS overtaken_count,
       max(delay) AS max_delay_seconds
FROM judged GROUP BY feed, change_day
