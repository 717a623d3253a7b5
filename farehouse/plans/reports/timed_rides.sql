-- Trips that have a pickup time and last less than a day, with their dropoff time.
SELECT pu_location_id, do_location_id, pickup_at, pickup_at + to_seconds(ride_seconds) AS dropoff_at
FROM (${parsed_trips})
WHERE pickup_at IS NOT NULL AND ride_seconds BETWEEN 1 AND 86399
