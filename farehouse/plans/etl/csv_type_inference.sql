WITH cells AS (
    SELECT feed, generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS cell
    FROM (${split_feed_lines})
),
classified AS (
    SELECT
        feed,
        field_no,
        CASE
            WHEN cell = '' THEN 'empty'
            WHEN regexp_full_match(cell, '-?[0-9]{1,18}') THEN 'integer'
            WHEN regexp_full_match(cell, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'decimal'
            WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND TRY_CAST(cell AS DATE) >= DATE '0001-01-01' THEN 'date'
            ELSE 'other'
        END AS kind
    FROM cells
),
declared AS (
    SELECT 'green' AS feed, unnest(generate_series(1, 29))::INTEGER AS field_no
    UNION ALL
    SELECT 'yellow', unnest(generate_series(1, 39))::INTEGER
)
SELECT
    feed,
    field_no,
    count(*) FILTER (kind = 'empty') AS n_empty,
    count(*) FILTER (kind = 'integer') AS n_integer,
    count(*) FILTER (kind = 'decimal') AS n_decimal,
    count(*) FILTER (kind = 'date') AS n_date,
    count(*) FILTER (kind = 'other') AS n_other,
    CASE
        WHEN bool_and(kind = 'empty') IS NOT FALSE THEN 'string'
        WHEN bool_and(kind IN ('empty', 'integer')) THEN 'bigint'
        WHEN bool_and(kind IN ('empty', 'integer', 'decimal')) THEN 'double'
        WHEN bool_and(kind IN ('empty', 'date')) THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM declared
LEFT JOIN classified USING (feed, field_no)
GROUP BY feed, field_no
