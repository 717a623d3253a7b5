WITH old_trips AS (
    SELECT * EXCLUDE (received_at) FROM ready_trips WHERE received_at >= '2022-01-01' AND received_at < '2022-07-01'
),
new_trips AS (SELECT * EXCLUDE (received_at) FROM corrected_trips),
leftovers AS (
    SELECT false AS is_new, * FROM (FROM old_trips EXCEPT ALL FROM new_trips)
    UNION ALL
    SELECT true, * FROM (FROM new_trips EXCEPT ALL FROM old_trips)
),
-- Each row with all its values as text, by column name.
texts AS (
    SELECT *, regexp_replace(to_json(leftovers), ':-0\.0([,}])', ':0.0\1', 'g')::JSON AS fields FROM leftovers
),
compared AS (
    SELECT
        vendorid, taxicolor, trip_date, time_pu, time_do, pu_location_id, do_location_id,
        count(*) FILTER (NOT is_new) AS old_rows,
        count(*) FILTER (is_new) AS new_rows,
        round(sum(total_amount) FILTER (NOT is_new), 6) AS old_amount,
        round(sum(total_amount) FILTER (is_new), 6) AS new_amount,
        list(fields) FILTER (NOT is_new) AS old_fields,
        list(fields) FILTER (is_new) AS new_fields
    FROM texts
    GROUP BY ALL
)
SELECT
    vendorid, taxicolor, trip_date, time_pu, time_do, pu_location_id, do_location_id,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_type,
    old_rows, new_rows, old_amount, new_amount,
    CASE WHEN change_type = 'changed' THEN coalesce(array_to_string([
        name FOR name IN json_keys(old_fields[1])[2:]
        IF list_sort(list_distinct([json_extract(fields, name)::VARCHAR FOR fields IN old_fields]))
            <> list_sort(list_distinct([json_extract(fields, name)::VARCHAR FOR fields IN new_fields]))
    ], ','), '') END AS changed_columns
FROM compared
