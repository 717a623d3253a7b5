-- Each member of each dimension, as text, with the trips that refer to it; and one row for all trips.
WITH trips AS (${parsed_trips}),
natural_keys AS (
    SELECT
        total_amount, fiscalmonthname, fiscalyear,
        unnest([
            'dim_data', 'dim_zona_pickup', 'dim_zona_dropoff', 'dim_tempo_pickup', 'dim_tempo_dropoff', 'dim_taxi',
            'dim_pagamento', 'dim_fornitore'
        ]) AS table_name,
        unnest([
            [trip_date::VARCHAR],
            [pu_location_id::VARCHAR, pu_borough, pu_zone],
            [do_location_id::VARCHAR, do_borough, do_zone],
            [ora_pu::VARCHAR, minuto_pu::VARCHAR, fascia_pu],
            [ora_do::VARCHAR, minuto_do::VARCHAR, fascia_do],
            [taxicolor, trip_type],
            [payment_code::VARCHAR],
            [vendorid::VARCHAR]
        ]) AS parts
    FROM trips
),
judged AS (SELECT *, list_count(parts) = len(parts) AS complete FROM natural_keys)
SELECT
    table_name,
    parts[1] AS member_1,
    if(table_name = 'dim_data', min(fiscalmonthname), parts[2]) AS member_2,
    if(table_name = 'dim_data', min(fiscalyear)::VARCHAR, parts[3]) AS member_3,
    count(*) FILTER (complete) AS trips,
    sum(total_amount) FILTER (complete) AS total_amount
FROM judged
WHERE complete OR table_name NOT LIKE 'dim_zona%'
GROUP BY table_name, parts
UNION ALL
SELECT 'fatt_corsa_taxi', NULL, NULL, NULL, count(*), sum(total_amount) FROM trips
