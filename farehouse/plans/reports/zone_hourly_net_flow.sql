WITH rides AS (${timed_rides}),
ends AS (
    SELECT pu_location_id AS location_id, date_trunc('hour', pickup_at) AS hour_start, -1 AS change FROM rides
    UNION ALL
    SELECT do_location_id, date_trunc('hour', dropoff_at), 1 FROM rides
)
SELECT
    location_id,
    hour_start,
    count(*) FILTER (change < 0) AS pickups,
    count(*) FILTER (change > 0) AS dropoffs,
    sum(change)::BIGINT AS net,
    (sum(sum(change)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM ends
WHERE location_id IS NOT NULL
GROUP BY location_id, hour_start
