WITH used AS (
    SELECT payment_method_id, count(DISTINCT payment_id) AS uses
    FROM {{ reports/typed_payments }} WHERE succeeded GROUP BY payment_method_id
), candidate AS (
    SELECT customer_id, payment_method_id, lower(trim(payment_method, ' ')) AS brand,
           {{ flag(is_default) }} IS TRUE AS is_default, coalesce(uses, 0) AS use_count
    FROM raw_payment_method LEFT JOIN used USING (payment_method_id)
    WHERE customer_id IS NOT NULL AND payment_method_id IS NOT NULL
      AND {{ flag(is_active) }} IS NOT FALSE
)
SELECT DISTINCT ON (customer_id) * FROM candidate
ORDER BY is_default DESC, use_count DESC, payment_method_id, brand NULLS LAST
