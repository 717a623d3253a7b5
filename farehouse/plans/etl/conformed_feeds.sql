-- All rows of both feeds in the hand-off columns, with the feed's name and whether cleaning keeps the row.
WITH united AS (
    SELECT
        'green' AS feed, store_and_fwd_flag, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount, payment_type, trip_type, taxicolor, trip_date,
        pulocationid AS pu_location_id, pickup_borough AS pu_borough, pickup_zone AS pu_zone,
        dolocationid AS do_location_id, dropoff_borough AS do_borough, dropoff_zone AS do_zone,
        year(trip_date) AS fiscalyear, quarter(trip_date) AS fiscalquarter, month(trip_date) AS fiscalmonthnumber,
        dayofweek(trip_date) AS dayofweek, dayname(trip_date) AS dayname, monthname(trip_date) AS fiscalmonthname,
        day(trip_date) AS dayofmonthnumber, vendorid,
        left(pickup_datetime, 8) AS time_pu, left(dropoff_datetime, 8) AS time_do
    FROM green_trips
    UNION ALL
    SELECT
        'yellow', store_and_fwd_flag, TRY_CAST(trunc(passenger_count) AS BIGINT), trip_distance, fare_amount, extra,
        mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
        TRY_CAST(trunc(payment_type) AS BIGINT), TRY_CAST(trunc(trip_type) AS BIGINT), taxicolor, trip_date,
        pulocationid, borough_pu, zone_pu, dolocationid, borough_do, zone_do,
        fiscalyear, fiscalquarter, fiscalmonthnumber, dayofweek, dayname, fiscalmonthname, dayofmonthnumber,
        TRY_CAST(trunc(vendorid) AS BIGINT), left(lpep_pickup_datetime, 8), left(lpep_dropoff_datetime, 8)
    FROM yellow_trips
),
pieces AS (
    SELECT
        *,
        [TRY_CAST(regexp_extract(p, '^ *([+-]?[0-9]+)', 1) AS BIGINT) FOR p IN string_split(time_pu, ':')] AS pu,
        [TRY_CAST(regexp_extract(p, '^ *([+-]?[0-9]+)', 1) AS BIGINT) FOR p IN string_split(time_do, ':')] AS dr
    FROM united
)
SELECT
    * EXCLUDE (pu, dr) REPLACE (
        CASE store_and_fwd_flag WHEN true THEN 'Y' WHEN false THEN 'N' END AS store_and_fwd_flag,
        payment_type::VARCHAR AS payment_type,
        trip_type::VARCHAR AS trip_type,
        pu_location_id::VARCHAR AS pu_location_id,
        do_location_id::VARCHAR AS do_location_id
    ),
    (dr[1] - pu[1]) * 3600 + (dr[2] - pu[2]) * 60 + dr[3] - pu[3] AS durata_viaggio_secondi,
    durata_viaggio_secondi / 60 AS durata_viaggio_minuti,
    CASE WHEN durata_viaggio_secondi = 0 THEN 'reject' ELSE 'clean' END AS sink,
    coalesce(pu_borough <> '' AND do_borough <> '', false) AS kept
FROM pieces
