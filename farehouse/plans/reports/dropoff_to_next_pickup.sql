WITH rides AS (${timed_rides}),
waits AS (
    SELECT
        d.do_location_id,
        hour(d.dropoff_at)::INTEGER AS dropoff_hour,
        date_diff('second', d.dropoff_at, p.pickup_at) AS wait
    FROM rides d
    ASOF LEFT JOIN rides p ON p.pu_location_id = d.do_location_id AND p.pickup_at > d.dropoff_at
    WHERE d.do_location_id IS NOT NULL
)
SELECT
    do_location_id,
    dropoff_hour,
    count(*) AS dropoffs,
    count(wait) AS followed,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds
FROM waits
GROUP BY ALL
