WITH invalid AS (
    SELECT feed, line_id, arg_min(column_name, field_no) AS bad_field
    FROM (${typed_feed_fields})
    WHERE NOT is_valid
    GROUP BY ALL
)
SELECT feed, line_id, file_name, line_no, if(fields IS NULL, 'shape', 'value') AS reason, bad_field, raw_line
FROM (${split_feed_lines})
LEFT JOIN invalid USING (feed, line_id)
WHERE fields IS NULL OR bad_field IS NOT NULL
