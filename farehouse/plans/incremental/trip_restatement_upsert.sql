SELECT
    vendorid, taxicolor, trip_date, time_pu, time_do, pu_location_id, do_location_id,
    fare_amount, tip_amount, total_amount, received_at
FROM ready_trips
WHERE (total_amount < 0) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY vendorid, taxicolor, trip_date, time_pu, time_do, pu_location_id, do_location_id
    ORDER BY received_at DESC, total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, fare_amount DESC NULLS LAST
) = 1
