SELECT
    nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
    passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount,
    nullif(payment_type, '') AS payment_type, nullif(trip_type, '') AS trip_type, nullif(taxicolor, '') AS taxicolor,
    trip_date,
    pu_location_id, nullif(pu_borough, '') AS pu_borough, nullif(pu_zone, '') AS pu_zone,
    do_location_id, nullif(do_borough, '') AS do_borough, nullif(do_zone, '') AS do_zone,
    fiscalyear, fiscalquarter, fiscalmonthnumber, dayofweek,
    nullif(dayname, '') AS dayname, nullif(fiscalmonthname, '') AS fiscalmonthname, dayofmonthnumber, vendorid,
    nullif(time_pu, '') AS time_pu, nullif(time_do, '') AS time_do,
    durata_viaggio_secondi, signed_minutes AS durata_viaggio_minuti
FROM (${parsed_trips})
