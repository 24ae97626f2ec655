WITH shipment AS (
    SELECT DISTINCT ON (order_item_id) order_item_id, order_id, product_id, changed_at AS shipped
    FROM order_item_change WHERE op <> 'D' AND {{ code(status) }} = 4 ORDER BY changed_at, change_id
), judged AS (
    SELECT DISTINCT ON (order_item_id) shipment.*, state.op, state.status, state.changed_at
    FROM shipment
    LEFT JOIN order_change AS state ON state.order_id = shipment.order_id AND changed_at <= shipped
    ORDER BY changed_at DESC, change_id DESC
)
SELECT order_item_id, order_id, product_id, {{ utc(shipped) }} AS shipped_at,
       {{ utc(changed_at) }} AS state_at
FROM judged
WHERE CASE WHEN op IS NOT NULL THEN op <> 'D' AND {{ code(status) }} = 2
           ELSE order_id IN (SELECT order_id FROM {{ plans/typed_orders }} WHERE status_code = 2) END
