-- The distinct order lines with their value in cents.
SELECT *, round({{ decimal(quantity) }} * {{ cents(unit_price) }}::DECIMAL(14, 0))::BIGINT AS value
FROM (SELECT DISTINCT * FROM raw_order_item)
