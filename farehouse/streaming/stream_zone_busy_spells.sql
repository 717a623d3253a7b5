WITH moments AS (
    SELECT
        pu_location_id,
        pickup_at,
        count(*) AS trips,
        date_diff('second', lag(pickup_at) OVER (PARTITION BY pu_location_id ORDER BY pickup_at), pickup_at) AS pause
    FROM (${parsed_trips})
    WHERE pickup_at IS NOT NULL AND pu_location_id IS NOT NULL
    GROUP BY pu_location_id, pickup_at
),
numbered AS (
    SELECT *, count(*) FILTER (pause >= 600) OVER (PARTITION BY pu_location_id ORDER BY pickup_at) AS spell
    FROM moments
)
SELECT pu_location_id, min(pickup_at) AS first_pickup, max(pickup_at) AS last_pickup, sum(trips)::BIGINT AS trips
FROM numbered
GROUP BY pu_location_id, spell
