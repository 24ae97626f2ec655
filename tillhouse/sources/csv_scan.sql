SELECT file_name,
       nullif(fields[list_position(header_names, 'order_id')], '') AS order_id,
       nullif(fields[list_position(header_names, 'customer_id')], '') AS customer_id,
       nullif(fields[list_position(header_names, 'address_id')], '') AS address_id,
       nullif(fields[list_position(header_names, 'status')], '') AS status,
       nullif(fields[list_position(header_names, 'order_amount')], '') AS order_amount,
       nullif(fields[list_position(header_names, 'currency')], '') AS currency,
       nullif(fields[list_position(header_names, 'order_date')], '') AS order_date
FROM {{ sources/split_csv_lines }} WHERE header_names IS NOT NULL
