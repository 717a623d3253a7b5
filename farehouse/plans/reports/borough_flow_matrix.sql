WITH flows AS (
    SELECT
        origin.borough AS from_borough,
        destination.borough AS to_borough,
        count(*) AS trips,
        sum(total_amount) AS revenue,
        avg(trip_distance) AS mean_distance
    FROM ready_trips
    LEFT JOIN taxi_zones origin ON origin.locationid = pu_location_id
    LEFT JOIN taxi_zones destination ON destination.locationid = do_location_id
    GROUP BY ALL
)
SELECT flows.*, coalesce(back.trips, 0) AS return_trips
FROM flows
LEFT JOIN flows back
    ON back.from_borough IS NOT DISTINCT FROM flows.to_borough
    AND back.to_borough IS NOT DISTINCT FROM flows.from_borough
