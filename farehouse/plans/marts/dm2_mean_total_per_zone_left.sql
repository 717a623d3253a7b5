SELECT pu_zone AS zone, avg(total_amount) AS avg_total
FROM (${labelled_trips})
WHERE durata_viaggio_minuti > 0
GROUP BY ALL
