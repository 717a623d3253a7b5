-- One row per field of each line of the right shape, read as every type, and whether it is valid as its own.
WITH layout AS (
    SELECT 'green' AS feed, row_number() OVER () AS field_no, column_name, column_type
    FROM (DESCRIBE main.green_trips)
    UNION ALL
    SELECT 'yellow', row_number() OVER (), column_name, column_type
    FROM (DESCRIBE main.yellow_trips)
),
cells AS (
    SELECT feed, line_id, generate_subscripts(fields, 1) AS field_no, nullif(unnest(fields), '') AS as_text
    FROM (${split_feed_lines})
)
SELECT
    feed,
    line_id,
    field_no,
    column_name,
    as_text,
    CASE WHEN regexp_full_match(replace(as_text, '.', ''), '-?[0-9]+')
        THEN TRY_CAST(replace(as_text, '.', '') AS BIGINT) END AS as_bigint,
    CASE WHEN regexp_full_match(replace(as_text, ',', ''), '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
        THEN TRY_CAST(replace(as_text, ',', '') AS DOUBLE) END AS as_double,
    CASE WHEN regexp_full_match(as_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND as_text >= '0001'
        THEN TRY_CAST(as_text AS DATE) END AS as_date,
    lower(as_text) IN ('y', 'yes', 'true', '1') AS as_flag,
    as_text IS NULL OR CASE column_type
        WHEN 'BIGINT' THEN as_bigint IS NOT NULL
        WHEN 'DOUBLE' THEN as_double IS NOT NULL
        WHEN 'DATE' THEN as_date IS NOT NULL
        ELSE true
    END AS is_valid
FROM cells
JOIN layout USING (feed, field_no)
