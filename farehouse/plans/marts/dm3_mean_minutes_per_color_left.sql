SELECT taxi_color, avg(durata_viaggio_minuti) AS avg_duration
FROM (${labelled_trips})
WHERE durata_viaggio_minuti > 0
GROUP BY ALL
