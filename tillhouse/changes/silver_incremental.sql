WITH source_line AS {{ changes/current_lines }}, source_order AS {{ changes/order_upsert }}
SELECT * FROM {{ plans/enriched_lines }}
