SELECT taxi_color, avg(durata_viaggio_minuti) AS media_durata
FROM (${labelled_trips})
WHERE taxi_color IS NOT NULL
GROUP BY ALL
