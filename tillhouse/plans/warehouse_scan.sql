SELECT * FROM raw_payment
