SELECT
    date_trunc('month', trip_date)::DATE AS trip_month,
    taxicolor,
    pu_location_id,
    count(*) AS numero_corse,
    avg(total_amount) AS avg_importo,
    max(received_at) AS last_received_at
FROM ready_trips
GROUP BY ALL
