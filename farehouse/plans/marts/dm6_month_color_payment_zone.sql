SELECT nome_mese, taxi_color, payment_type, pu_zone AS zone, count(*) AS numero_corse, avg(total_amount) AS avg_importo
FROM (${labelled_trips})
WHERE durata_viaggio_minuti > 0
    AND data IS NOT NULL AND taxi_color IS NOT NULL AND payment_type IS NOT NULL AND pu_zone IS NOT NULL
GROUP BY ALL
