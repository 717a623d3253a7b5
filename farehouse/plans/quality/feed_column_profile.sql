WITH cells AS (
    SELECT 'green' AS feed, column_name, column_type, cell
    FROM (SELECT COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM green_trips)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE green_trips) USING (column_name)
    UNION ALL
    SELECT 'yellow', column_name, column_type, cell
    FROM (SELECT COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM yellow_trips)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE yellow_trips) USING (column_name)
),
fields AS (
    SELECT 'green' AS feed, column_name FROM (DESCRIBE green_trips)
    UNION ALL
    SELECT 'yellow', column_name FROM (DESCRIBE yellow_trips)
),
typed AS (SELECT *, CASE WHEN column_type IN ('BIGINT', 'DOUBLE') THEN cell::DOUBLE END AS number FROM cells)
SELECT
    feed,
    column_name,
    count(column_type) AS n_rows,
    count(column_type) - count(cell) AS n_null,
    count(DISTINCT if(number = 0, '0', if(isnan(number), 'nan', cell))) AS n_distinct,
    min(number) FILTER (isfinite(number)) AS min_number,
    max(number) FILTER (isfinite(number)) AS max_number,
    (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM fields
LEFT JOIN typed USING (feed, column_name)
WHERE column_name <> 'received_at'
GROUP BY ALL
