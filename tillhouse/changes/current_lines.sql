-- The order lines after their change feed.
SELECT * FROM raw_order_item ANTI JOIN order_item_change USING (order_item_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at, received_at)
FROM (SELECT DISTINCT ON (order_item_id) * FROM order_item_change
      ORDER BY changed_at DESC, change_id DESC)
WHERE op <> 'D'
