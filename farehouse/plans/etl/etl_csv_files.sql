-- Amounts go through their shortest text into exact decimals; a tie whose last kept digit is even is cut, not raised.
WITH green_trips AS (${green_csv_read}),
yellow_trips AS (${yellow_csv_read}),
exact AS (
    SELECT
        *,
        list_zip(
            [trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount]
                ::VARCHAR[]::DECIMAL(38, 20)[],
            [3, 2, 2, 2, 3, 3, 2, 3]
        ) AS amounts
    FROM (${etl_clean_trips})
),
texts AS (
    SELECT
        sink,
        [store_and_fwd_flag, passenger_count::VARCHAR]
        || [
            rtrim(rtrim(CASE a[2]
                WHEN 2 THEN if(abs(a[1]) % 0.02 = 0.005, trunc(a[1], 2), round(a[1], 2))::VARCHAR
                WHEN 3 THEN if(abs(a[1]) % 0.002 = 0.0005, trunc(a[1], 3), round(a[1], 3))::VARCHAR
            END, '0'), '.')
            FOR a IN amounts
        ]
        || [
            payment_type, trip_type, taxicolor, trip_date::VARCHAR, pu_location_id, pu_borough, pu_zone,
            do_location_id, do_borough, do_zone, fiscalyear::VARCHAR, fiscalquarter::VARCHAR,
            fiscalmonthnumber::VARCHAR, dayofweek::VARCHAR, dayname, fiscalmonthname, dayofmonthnumber::VARCHAR,
            vendorid::VARCHAR, time_pu, time_do, durata_viaggio_secondi::VARCHAR,
            regexp_replace(printf('%.10f', durata_viaggio_minuti), '\.([0-9]+?)0*$', ',\1')
        ] AS fields
    FROM exact
)
SELECT
    sink,
    array_to_string(
        [if(regexp_matches(f, '[,"\r\n]'), '"' || replace(f, '"', '""') || '"', coalesce(f, '')) FOR f IN fields], ','
    ) AS csv_line
FROM texts
