SELECT
    row_number() OVER (
        ORDER BY trip_date NULLS FIRST, time_pu NULLS FIRST, time_do NULLS FIRST, pu_location_id NULLS FIRST,
            do_location_id NULLS FIRST, taxicolor NULLS FIRST, vendorid NULLS FIRST, total_amount NULLS FIRST
    ) - 1 AS id_corsa,
    trip_date, time_pu, time_do, pu_location_id, do_location_id, taxicolor, vendorid, total_amount
FROM ready_trips
