WITH RECURSIVE basket AS {{ reports/baskets }},
occurrence AS (
    SELECT order_id, [product_id] AS members FROM basket
    UNION ALL
    SELECT order_id, list_append(members, product_id)
    FROM occurrence JOIN basket USING (order_id) WHERE product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 10
)
SELECT array_to_string(members, '|') AS products, len(members)::INTEGER AS set_size,
       count(*) AS basket_count
FROM occurrence WHERE len(members) >= 3 GROUP BY members
