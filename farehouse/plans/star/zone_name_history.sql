WITH daily AS (
    SELECT pu_location_id AS location_id, trip_date, pu_zone AS zone
    FROM ready_trips
    WHERE pu_location_id IS NOT NULL AND pu_zone IS NOT NULL AND trip_date IS NOT NULL
    GROUP BY pu_location_id, trip_date, pu_zone
    QUALIFY row_number() OVER (PARTITION BY pu_location_id, trip_date ORDER BY count(*) DESC, pu_zone) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY zone IS DISTINCT FROM lag(zone) OVER (PARTITION BY location_id ORDER BY trip_date)
)
SELECT
    location_id,
    (row_number() OVER by_date)::INTEGER AS version,
    zone,
    trip_date AS valid_from,
    lead(trip_date) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY location_id ORDER BY trip_date)
