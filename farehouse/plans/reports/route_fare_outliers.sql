WITH priced AS (SELECT * FROM ready_trips WHERE isfinite(fare_amount) AND fare_amount > 0),
quartiles AS (
    SELECT
        pu_location_id,
        do_location_id,
        list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1,
        list_sort(list(fare_amount))[(count(*) * 3 + 3) // 4] AS q3
    FROM priced
    GROUP BY ALL
)
SELECT
    trip_date, time_pu, vendorid, pu_location_id, do_location_id, fare_amount, q1, q3,
    if(fare_amount > q3, 'high', 'low') AS side
FROM priced
JOIN quartiles USING (pu_location_id, do_location_id)
WHERE fare_amount > q3 + 3 * (q3 - q1) + 0.000001 OR fare_amount < q1 - 3 * (q3 - q1) - 0.000001
