WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency
    FROM {{ quality/raw_cells }}
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, count({{ number(value) }}) AS number_count,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM cells GROUP BY table_name, column_name
