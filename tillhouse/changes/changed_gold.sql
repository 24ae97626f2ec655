-- The gold reports of the orders and lines after their change feeds.
WITH heads AS {{ changes/order_upsert }}, lines AS {{ changes/current_lines }}
SELECT * FROM (
    WITH raw_order AS (FROM heads), raw_order_item AS (FROM lines)
    SELECT * FROM {{ plans/gold_layer_build }}
)
