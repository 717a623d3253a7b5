WITH lines AS (SELECT 'green' AS feed, * FROM green_lines UNION ALL SELECT 'yellow', * FROM yellow_lines),
layouts AS (
    SELECT 'green' AS feed, string_agg(column_name, ',') AS columns FROM (DESCRIBE green_trips)
    UNION ALL
    SELECT 'yellow', string_agg(column_name, ',') FROM (DESCRIBE yellow_trips)
),
accepted AS (
    SELECT 'green' AS feed, line_id, trip_date FROM (${green_csv_read})
    UNION ALL
    SELECT 'yellow', line_id, trip_date FROM (${yellow_csv_read})
),
files AS (
    SELECT
        feed,
        file_name,
        bool_and(
            replace(lower(replace(raw_line, '"', '')), ',date,', ',trip_date,') || ',received_at' = layouts.columns
        ) FILTER (line_no = 1) AS header_as_declared,
        count(*) FILTER (line_no > 1) AS data_lines,
        data_lines - count(accepted.line_id) AS malformed_lines,
        min(trip_date) AS first_date,
        max(trip_date) AS last_date,
        list(raw_line ORDER BY raw_line) FILTER (line_no > 1) AS content
    FROM lines
    JOIN layouts USING (feed)
    LEFT JOIN accepted USING (feed, line_id)
    WHERE line_no >= 1
    GROUP BY feed, file_name
)
SELECT
    * EXCLUDE (content),
    if(data_lines > 0, nullif(min(file_name) OVER (PARTITION BY feed, content), file_name), NULL) AS copy_of
FROM files
