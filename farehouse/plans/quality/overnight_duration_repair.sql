SELECT
    taxicolor,
    pu_location_id,
    do_location_id,
    pickup_at,
    trip_date::TIMESTAMP + to_seconds(do_clock + if(do_clock < pu_clock, 86400, 0)) AS dropoff_at,
    do_clock < pu_clock AS overnight,
    date_diff('second', pickup_at, dropoff_at) AS ride_seconds
FROM (${parsed_trips})
WHERE pickup_at IS NOT NULL AND do_clock IS NOT NULL
