WITH windows AS (
    SELECT
        time_bucket(INTERVAL 30 MINUTE, pickup_at) - to_minutes(unnest([0, 30])) AS window_start,
        pu_location_id,
        total_amount
    FROM (${parsed_trips})
    WHERE pickup_at IS NOT NULL AND pu_location_id IS NOT NULL
)
SELECT window_start, pu_location_id, borough, count(*) AS trips, sum(total_amount) AS revenue
FROM windows
LEFT JOIN taxi_zones ON locationid = pu_location_id
GROUP BY ALL
