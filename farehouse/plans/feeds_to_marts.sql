WITH cleaned AS (
    SELECT *, CASE WHEN abs(total_amount) < 1e15 THEN total_amount::VARCHAR::DECIMAL(38, 20) END AS exact_total
    FROM (${etl_clean_trips})
    WHERE sink = 'clean'
),
handed_off AS (
    SELECT
        min(nullif(fiscalmonthname, '')) OVER (PARTITION BY trip_date) AS nome_mese,
        nullif(taxicolor, '') AS taxi_color,
        CASE WHEN abs(payment_type::HUGEINT) < 1e9 THEN payment_type::INTEGER END AS payment_code,
        nullif(pu_zone, '') AS zone,
        coalesce(
            if(abs(exact_total) % 0.002 = 0.0005, trunc(exact_total, 3), round(exact_total, 3))::DOUBLE, total_amount
        ) AS total,
        trip_date, trip_type, pu_location_id, durata_viaggio_secondi
    FROM cleaned
)
SELECT nome_mese, taxi_color, payment_code AS payment_type, zone, count(*) AS numero_corse, avg(total) AS avg_importo
FROM handed_off
WHERE COLUMNS(* EXCLUDE (nome_mese, total)) IS NOT NULL
GROUP BY ALL
