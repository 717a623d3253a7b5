-- The data lines of both feeds with their unquoted fields, which are null for a line of the wrong shape.
WITH lines AS (
    SELECT 'green' AS feed, 29 AS width, * FROM green_lines
    UNION ALL
    SELECT 'yellow', 39, * FROM yellow_lines
),
split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS found
    FROM lines
    WHERE line_no > 1
)
SELECT feed, line_id, file_name, line_no, raw_line, CASE WHEN len(found) = width THEN found END AS fields
FROM split
