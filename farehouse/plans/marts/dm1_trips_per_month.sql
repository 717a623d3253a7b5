SELECT nome_mese, count(*) AS numero_corse
FROM (${labelled_trips})
WHERE data IS NOT NULL
GROUP BY ALL
