-- The members of all eight dimensions, without their ids.
WITH trips AS (${parsed_trips})
SELECT
    'dim_data' AS dimension, trip_date AS data, min(dayofmonthnumber) AS giorno_mese,
    min(dayofweek) AS giorno_settimana, min(dayname) AS nome_giorno, min(fiscalmonthnumber) AS mese,
    min(fiscalmonthname) AS nome_mese, min(fiscalquarter) AS trimestre, min(fiscalyear) AS anno
FROM trips
GROUP BY trip_date
UNION BY NAME
SELECT 'dim_zona_pickup' AS dimension, pu_location_id AS location_id, pu_borough AS borough, pu_zone AS zone
FROM trips
WHERE pu_location_id IS NOT NULL AND pu_borough IS NOT NULL AND pu_zone IS NOT NULL
UNION BY NAME
SELECT 'dim_zona_dropoff' AS dimension, do_location_id AS location_id, do_borough AS borough, do_zone AS zone
FROM trips
WHERE do_location_id IS NOT NULL AND do_borough IS NOT NULL AND do_zone IS NOT NULL
UNION BY NAME
SELECT 'dim_tempo_pickup' AS dimension, ora_pu, minuto_pu, fascia_pu FROM trips
UNION BY NAME
SELECT 'dim_tempo_dropoff' AS dimension, ora_do, minuto_do, fascia_do FROM trips
UNION BY NAME
SELECT 'dim_taxi' AS dimension, taxicolor AS taxi_color, trip_type FROM trips
UNION BY NAME
SELECT 'dim_pagamento' AS dimension, payment_code AS payment_type FROM trips
UNION BY NAME
SELECT 'dim_fornitore' AS dimension, vendorid AS vendor_code FROM trips
