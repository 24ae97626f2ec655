WITH source_line AS (SELECT * FROM raw_order_item), source_order AS (SELECT * FROM raw_order)
SELECT * FROM {{ plans/enriched_lines }}
