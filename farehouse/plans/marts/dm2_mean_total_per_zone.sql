SELECT pu_zone AS zone, avg(total_amount) AS media_importo
FROM (${labelled_trips})
WHERE pu_zone IS NOT NULL
GROUP BY ALL
