WITH order_feed AS (FROM order_change WHERE {{ utc(changed_at) }} >= '2024-01-15'),
line_feed AS (FROM order_item_change WHERE {{ utc(changed_at) }} >= '2024-01-15')
SELECT 1 AS batch_no, * FROM (
    WITH order_change AS (FROM order_feed WHERE {{ utc(received_at) }} < '2024-01-29'),
    order_item_change AS (FROM line_feed WHERE {{ utc(received_at) }} < '2024-01-29')
    SELECT * FROM {{ changes/changed_gold }}
)
UNION ALL
SELECT 2, * FROM (
    WITH order_change AS (FROM order_feed), order_item_change AS (FROM line_feed)
    SELECT * FROM {{ changes/changed_gold }} WHERE report <> 'mostSoldProductLastMonth'
    UNION ALL (
        SELECT 'mostSoldProductLastMonth', NULL, product_id, product_name, NULL,
               sum({{ number(quantity) }}) AS units
        FROM {{ changes/silver_incremental }} WHERE order_status <> 'Canceled' AND order_month = 1
        GROUP BY product_id, product_name
        ORDER BY units DESC NULLS LAST, product_id NULLS FIRST, product_name NULLS FIRST LIMIT 10
    )
)
