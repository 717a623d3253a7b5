WITH feeds AS (
    SELECT
        'green' AS feed, trip_date, pickup_datetime AS pickup_time, pulocationid, dolocationid, total_amount,
        nullif(pickup_borough, '') AS own_pu, nullif(dropoff_borough, '') AS own_do
    FROM green_trips
    UNION ALL
    SELECT
        'yellow', trip_date, lpep_pickup_datetime, pulocationid, dolocationid, total_amount,
        nullif(borough_pu, ''), nullif(borough_do, '')
    FROM yellow_trips
)
SELECT
    feed, trip_date, pickup_time, pulocationid, dolocationid, total_amount,
    coalesce(own_pu, nullif(origin.borough, '')) AS pu_borough,
    coalesce(own_do, nullif(destination.borough, '')) AS do_borough,
    pu_borough IS NOT NULL AND do_borough IS NOT NULL AS recovered
FROM feeds
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones destination ON destination.locationid = dolocationid
WHERE own_pu IS NULL OR own_do IS NULL
