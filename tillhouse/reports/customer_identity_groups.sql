WITH RECURSIVE contact AS (
    SELECT customer_id,
           unnest(['email ' || nullif(lower(trim(email, ' ')), ''),
                   'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')]) AS handle
    FROM raw_customer WHERE customer_id IS NOT NULL
), link AS (
    SELECT DISTINCT one.customer_id AS near, two.customer_id AS far
    FROM contact AS one JOIN contact AS two USING (handle)
), reach AS (
    SELECT customer_id, customer_id AS member FROM contact
    UNION
    SELECT customer_id, far FROM reach JOIN link ON near = member
)
SELECT customer_id, min(member) AS group_id, count(DISTINCT member) AS group_size
FROM reach GROUP BY customer_id
