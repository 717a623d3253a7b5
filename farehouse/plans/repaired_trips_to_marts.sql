WITH trips AS (
    SELECT *, (vendorid, taxicolor, trip_date, time_pu, time_do, pu_location_id, do_location_id) AS trip
    FROM (${parsed_trips})
),
winners AS (
    FROM trips
    WHERE (total_amount < 0) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY trip
        ORDER BY received_at DESC, total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
            fare_amount DESC NULLS LAST, payment_code DESC NULLS LAST
    ) = 1
)
SELECT
    monthname(trip_date) AS nome_mese,
    CASE lower(trim(taxicolor, ' ')) WHEN 'green' THEN 'Green' WHEN 'yellow' THEN 'Yellow' END AS taxi_color,
    payment_code AS payment_type,
    zone_name AS zone,
    count(*) AS numero_corse,
    avg(total_amount) AS avg_importo,
    avg((do_clock - pu_clock + 86400) % 86400 / 60) AS media_durata
FROM winners
ANTI JOIN (FROM trips WHERE total_amount < 0) AS refunds
    ON refunds.trip IS NOT DISTINCT FROM winners.trip AND refunds.total_amount = -winners.total_amount
LEFT JOIN taxi_zones ON locationid = pu_location_id
WHERE trip_date IS NOT NULL AND do_clock <> pu_clock
GROUP BY ALL
