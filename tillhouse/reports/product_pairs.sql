WITH basket AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM {{ reports/baskets }}
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
       count(*) / a.holders AS confidence_a, count(*) / b.holders AS confidence_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket) / (a.holders * b.holders) AS lift
FROM basket AS a JOIN basket AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders HAVING count(*) >= 3
