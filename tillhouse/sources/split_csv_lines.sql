-- Every data line with its fields and the names in its file's header.
WITH split AS (
    SELECT *, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END
        FOR field IN regexp_extract_all(
            ',' || CASE WHEN line_no = 1 THEN ltrim(line_text, chr(65279)) ELSE line_text END,
            ',("(?:\\"|[^"])*"|[^,]*)', 1)
    ] AS fields
    FROM order_csv_line
)
SELECT line.*, header.fields AS header_names
FROM split AS line
LEFT JOIN split AS header ON header.file_name = line.file_name AND header.line_no = 1
WHERE line.line_no > 1 AND trim(line.line_text, ' ') <> ''
