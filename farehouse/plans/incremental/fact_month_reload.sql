SELECT
    date_trunc('month', trip_date)::DATE AS trip_month,
    count(*) FILTER (received_at < TIMESTAMP '2022-07-01') AS trips_before,
    count(*) AS trips_after,
    sum(total_amount) AS total_amount,
    max(received_at) >= TIMESTAMP '2022-07-01' AS reloaded
FROM ready_trips
GROUP BY ALL
