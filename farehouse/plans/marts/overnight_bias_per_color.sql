SELECT
    taxi_color,
    count(*) AS timed_trips,
    count(*) FILTER (durata_viaggio_secondi < 0) AS overnight_trips,
    avg(durata_viaggio_minuti) AS media_durata,
    avg(if(durata_viaggio_secondi < 0, (durata_viaggio_secondi + 86400) / 60, durata_viaggio_minuti))
        AS true_mean_minutes
FROM (${labelled_trips})
WHERE taxi_color IS NOT NULL AND durata_viaggio_minuti IS NOT NULL
GROUP BY ALL
