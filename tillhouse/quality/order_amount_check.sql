WITH head AS (
    SELECT order_id, max(amount_cents) AS order_cents
    FROM {{ plans/typed_orders }} WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT head.order_id, order_cents, count(line.order_id) AS line_count,
       CASE WHEN bool_and(value IS NOT NULL) THEN sum(value)::BIGINT END AS line_cents,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN order_cents IS NULL OR line_cents IS NULL THEN 'unreadable'
            WHEN order_cents = line_cents THEN 'match' ELSE 'mismatch' END AS verdict
FROM head LEFT JOIN {{ quality/valued_lines }} AS line ON line.order_id = head.order_id
GROUP BY head.order_id, order_cents
