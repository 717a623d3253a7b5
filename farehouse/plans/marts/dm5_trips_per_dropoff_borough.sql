SELECT do_borough AS borough, count(*) AS numero_corse
FROM (${labelled_trips})
WHERE do_borough IS NOT NULL
GROUP BY ALL
