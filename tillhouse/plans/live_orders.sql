-- The typed orders that are not canceled.
SELECT * FROM {{ plans/typed_orders }} WHERE status_code <> 2
