WITH watched AS (
    SELECT
        trip_month,
        taxicolor,
        vendorid::VARCHAR AS vendorid,
        passenger_count::VARCHAR AS passenger_count,
        pu_borough,
        payment_code::VARCHAR AS payment_type,
        fascia_pu,
        if(trip_distance <= 0, 'at most 0', 'above ' || list_max([n FOR n IN [0, 1, 2, 5, 10] IF n < trip_distance]))
            AS trip_distance,
        if(fare_amount <= 0, 'at most 0', 'above ' || list_max([n FOR n IN [0, 5, 10, 20, 50] IF n < fare_amount]))
            AS fare_amount
    FROM (${parsed_trips})
    WHERE trip_month IS NOT NULL
),
counts AS (
    SELECT trip_month, field, value, count(*) AS n
    FROM watched UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (trip_month))))
    GROUP BY ALL
),
months AS (SELECT trip_month, count(*) AS trips FROM watched GROUP BY ALL),
shifts AS (
    SELECT
        later.trip_month,
        field,
        later.trips,
        earlier.trips AS trips_before,
        value,
        sum(if(counts.trip_month = later.trip_month, n / later.trips, -n / earlier.trips)) AS shift
    FROM months AS later
    JOIN months AS earlier ON later.trip_month = earlier.trip_month + INTERVAL 1 MONTH
    JOIN counts ON counts.trip_month IN (earlier.trip_month, later.trip_month)
    GROUP BY ALL
)
SELECT
    trip_month,
    field,
    trips,
    trips_before,
    sum(abs(shift)) / 2 AS drift,
    first(value ORDER BY abs(shift) DESC, shift DESC, value DESC NULLS LAST) AS top_value,
    first(shift ORDER BY abs(shift) DESC, shift DESC) AS top_shift
FROM shifts
GROUP BY ALL
