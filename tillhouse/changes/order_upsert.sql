SELECT * FROM raw_order ANTI JOIN order_change USING (order_id)
UNION ALL
SELECT * EXCLUDE (change_id, op, changed_at, received_at)
FROM (SELECT DISTINCT ON (order_id) * FROM order_change ORDER BY changed_at DESC, change_id DESC)
WHERE op <> 'D'
