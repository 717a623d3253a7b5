SELECT do_borough AS borough, count(*) AS len
FROM (${labelled_trips})
WHERE durata_viaggio_minuti > 0
GROUP BY ALL
