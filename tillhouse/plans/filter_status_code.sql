SELECT * FROM raw_order WHERE {{ code(status) }} <> 2
