SELECT data, taxi_color, pu_zone AS zone, count(*) AS numero_corse, sum(total_amount) AS total_amount
FROM (${labelled_trips})
GROUP BY ALL
