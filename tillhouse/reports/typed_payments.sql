-- The distinct payment attempts with their readings.
SELECT DISTINCT *, {{ cents(amount) }} AS amount_cents, {{ flag(success) }} AS succeeded
FROM raw_payment
