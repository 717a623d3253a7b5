SELECT
    pu_location_id,
    trip_date,
    count(*) AS trips,
    sum(count(*)) OVER (by_date RANGE INTERVAL 6 DAY PRECEDING) / 7 AS mean_7d,
    sum(count(*)) OVER (by_date RANGE INTERVAL 27 DAY PRECEDING) / 28 AS mean_28d
FROM ready_trips
WHERE trip_date IS NOT NULL AND pu_location_id IS NOT NULL
GROUP BY pu_location_id, trip_date
WINDOW by_date AS (PARTITION BY pu_location_id ORDER BY trip_date)
