WITH head AS (
    SELECT order_id, max(status_code) AS status_code
    FROM {{ plans/typed_orders }} WHERE order_id IS NOT NULL GROUP BY order_id
), line AS (SELECT DISTINCT *, coalesce({{ code(status) }}, 0) AS line_code FROM raw_order_item)
SELECT order_id, status_code,
       count(*) FILTER (line_code BETWEEN 1 AND 4) AS open_lines,
       count(*) FILTER (line_code = 5) AS canceled_lines,
       count(*) FILTER (line_code = 6) AS delivered_lines,
       count(*) FILTER (line_code NOT BETWEEN 1 AND 6) AS unknown_lines,
       CASE WHEN count(line_code) = 0 OR unknown_lines > 0 THEN NULL
            WHEN open_lines > 0 THEN 1 WHEN delivered_lines > 0 THEN 3 ELSE 2 END AS implied_code,
       status_code = implied_code AS agrees
FROM head LEFT JOIN line USING (order_id) GROUP BY order_id, status_code
