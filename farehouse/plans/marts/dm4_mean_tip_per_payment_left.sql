SELECT payment_type::BIGINT AS payment_type, avg(tip_amount) AS avg_tip
FROM (${labelled_trips})
WHERE durata_viaggio_minuti > 0
GROUP BY ALL
