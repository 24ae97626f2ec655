SELECT file_name, line_no,
       CASE WHEN list_position(header_names, 'order_id') IS NULL THEN 'no_header'
            WHEN len(fields) < len(header_names) THEN 'too_few_fields'
            WHEN len(fields) > len(header_names) THEN 'too_many_fields'
            WHEN fields[list_position(header_names, 'order_id')] = '' THEN 'no_order_id'
       END AS reason,
       line_text
FROM {{ sources/split_csv_lines }} WHERE reason IS NOT NULL
