WITH RECURSIVE pair AS {{ reports/product_pairs }},
arc AS (
    SELECT *, sum(pair_count) OVER (PARTITION BY origin) AS strength
    FROM (SELECT unnest([product_a, product_b]) AS origin, unnest([product_b, product_a]) AS target,
                 pair_count FROM pair)
), size AS (SELECT count(DISTINCT origin) AS nodes FROM arc),
walk AS (
    SELECT 0 AS step, origin AS product_id, count(*) AS neighbour_count,
           1 / (SELECT nodes FROM size) AS score
    FROM arc GROUP BY origin
    UNION ALL
    SELECT step + 1, target, count(*),
           0.15 / (SELECT nodes FROM size) + 0.85 * sum(score * pair_count / strength)
    FROM walk JOIN arc ON origin = product_id WHERE step < 20 GROUP BY step, target
)
SELECT product_id, neighbour_count, score FROM walk WHERE step = 20
