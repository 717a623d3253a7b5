SELECT
    nome_mese, taxi_color, payment_type::VARCHAR AS payment_type, pu_zone AS zone,
    avg(total_amount) AS avg_importo, count(*) AS numero_corse
FROM (${labelled_trips})
WHERE durata_viaggio_minuti > 0
GROUP BY ALL
