WITH product AS (
    SELECT product_id, sum({{ number(quantity) }}) AS units FROM raw_order_item
    WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM {{ plans/live_orders }})
    GROUP BY product_id HAVING units > 0
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(units) OVER best AS so_far, sum(units) OVER () AS total
    FROM product WINDOW best AS (ORDER BY units DESC, product_id)
)
SELECT product_id, units, place, so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - units) < 80 * total THEN 'A'
            WHEN 100 * (so_far - units) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
