-- A table that is empty beforehand does not show up here.
WITH expired AS (
    SELECT customer_id FROM (
        SELECT customer_id, {{ written_date(signup_date) }} AS day FROM raw_customer
        UNION ALL SELECT customer_id, order_day FROM {{ plans/typed_orders }}
    )
    WHERE customer_id IN (SELECT customer_id FROM raw_customer)
    GROUP BY customer_id HAVING max(day) < DATE '2022-01-15'
), erased_method AS (
    SELECT payment_method_id FROM raw_payment_method WHERE customer_id IN (FROM expired)
), cell AS (
    SELECT 'customer' AS table_name, *
    FROM (SELECT *, (customer_id IN (FROM expired)) IS TRUE AS gone FROM raw_customer)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE gone)))
    UNION ALL SELECT 'address', *
    FROM (SELECT *, (customer_id IN (FROM expired)) IS TRUE AS gone FROM raw_address)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE gone)))
    UNION ALL SELECT 'payment_method', *
    FROM (SELECT *, (customer_id IN (FROM expired)) IS TRUE AS gone FROM raw_payment_method)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE gone)))
    UNION ALL SELECT 'order', *
    FROM (
        SELECT * REPLACE (if(customer_id IN (FROM expired), NULL, customer_id) AS customer_id,
                          if(customer_id IN (FROM expired), NULL, address_id) AS address_id),
               false AS gone
        FROM raw_order
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE gone)))
    UNION ALL SELECT 'payment', *
    FROM (
        SELECT * REPLACE (if(payment_method_id IN (FROM erased_method), NULL, payment_method_id)
                              AS payment_method_id),
               false AS gone
        FROM raw_payment
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE gone)))
)
SELECT table_name, column_name, count(*) FILTER (NOT gone) AS row_count,
       count(*) FILTER (gone) AS deleted_rows,
       count(*) FILTER (NOT gone AND value IS NULL) AS null_count,
       count(DISTINCT value) FILTER (NOT gone) AS distinct_count,
       coalesce(sum(length(value)) FILTER (NOT gone), 0)::BIGINT AS char_total
FROM cell GROUP BY table_name, column_name
