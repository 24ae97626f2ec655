WITH side AS (
    SELECT *, false AS is_new FROM {{ plans/gold_layer_build }}
    UNION ALL
    SELECT *, true FROM {{ changes/changed_gold }}
), pair AS (
    SELECT report, product_id, product_name, order_week,
           bool_and(is_new) AS only_new, bool_and(NOT is_new) AS only_old,
           max(measure) FILTER (NOT is_new) AS old_quantity, max(measure) FILTER (is_new) AS new_quantity
    FROM side WHERE report LIKE '%Product%' GROUP BY ALL
)
SELECT report, product_id, product_name, order_week,
       CASE WHEN only_new THEN 'added' WHEN only_old THEN 'removed' ELSE 'changed' END AS change_kind,
       old_quantity, new_quantity
FROM pair
WHERE only_new OR only_old OR (old_quantity IS NULL) <> (new_quantity IS NULL)
   OR abs(old_quantity - new_quantity) > 0.000001
