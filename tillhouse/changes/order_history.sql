WITH event AS (
    SELECT order_id, NULL::TIMESTAMP AS moment, 0 AS change_id, [status, order_amount] AS state
    FROM (SELECT DISTINCT ON (order_id) * FROM raw_order WHERE order_id IS NOT NULL
          ORDER BY status DESC NULLS LAST, order_amount DESC NULLS LAST)
    UNION
    SELECT order_id, {{ utc(changed_at) }}, change_id,
           CASE WHEN op <> 'D' THEN [status, order_amount] END
    FROM order_change
), turn AS (
    SELECT * FROM event
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY order_id ORDER BY moment NULLS FIRST, change_id)
)
SELECT order_id, count(state) OVER life::INTEGER AS version_no, state[1] AS status,
       state[2] AS order_amount, moment AS valid_from, lead(moment) OVER life AS valid_to
FROM turn WINDOW life AS (PARTITION BY order_id ORDER BY moment NULLS FIRST, change_id)
QUALIFY state IS NOT NULL
