WITH texts AS (
    SELECT
        unnest(['taxicolor', 'pu_borough', 'do_borough', 'pu_zone', 'do_zone']) AS column_name,
        unnest([taxicolor, pu_borough, do_borough, pu_zone, do_zone]) AS full_value,
        unnest([5, 9, 9, 33, 33]) AS width
    FROM ready_trips
),
counted AS (
    SELECT column_name, full_value, left(full_value, width) AS cut_value, count(*) AS trips FROM texts GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY column_name, cut_value) AS merged_values
FROM counted
QUALIFY full_value <> cut_value
