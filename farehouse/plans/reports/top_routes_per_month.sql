WITH routes AS (
    SELECT
        date_trunc('month', trip_date)::DATE AS trip_month, pu_location_id, do_location_id,
        count(*) AS trips, sum(total_amount) AS revenue
    FROM ready_trips
    WHERE trip_date IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    trip_month,
    (row_number() OVER (PARTITION BY trip_month ORDER BY trips DESC, pu_location_id, do_location_id))::INTEGER AS place,
    pu_location_id,
    do_location_id,
    trips,
    trips / sum(trips) OVER (PARTITION BY trip_month) AS month_share,
    revenue
FROM routes
QUALIFY place <= 10
