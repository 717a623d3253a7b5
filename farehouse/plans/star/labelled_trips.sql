-- Each trip as the star shows it: a null anywhere in a dimension's natural key blanks all of that dimension's columns.
SELECT
    trip_date AS data,
    if(trip_date IS NULL, NULL, min(fiscalmonthname) OVER (PARTITION BY trip_date)) AS nome_mese,
    if(pu_borough IS NULL OR pu_zone IS NULL, NULL, pu_location_id) AS pu_location_id,
    if(pu_location_id IS NULL OR pu_zone IS NULL, NULL, pu_borough) AS pu_borough,
    if(pu_location_id IS NULL OR pu_borough IS NULL, NULL, pu_zone) AS pu_zone,
    if(do_borough IS NULL OR do_zone IS NULL, NULL, do_location_id) AS do_location_id,
    if(do_location_id IS NULL OR do_zone IS NULL, NULL, do_borough) AS do_borough,
    if(do_location_id IS NULL OR do_borough IS NULL, NULL, do_zone) AS do_zone,
    ora_pu, minuto_pu, nullif(fascia_pu, 'Sconosciuta') AS fascia_pu,
    ora_do, minuto_do, nullif(fascia_do, 'Sconosciuta') AS fascia_do,
    if(trip_type IS NULL, NULL, taxicolor) AS taxi_color,
    if(taxicolor IS NULL, NULL, trip_type) AS trip_type,
    vendorid AS vendor_code,
    payment_code AS payment_type,
    passenger_count, trip_distance, durata_viaggio_secondi, abs_minutes AS durata_viaggio_minuti,
    fare_amount, tip_amount, tolls_amount, extra, mta_tax, improvement_surcharge, total_amount
FROM (${parsed_trips})
