SELECT payment_type, avg(tip_amount) AS media_mancia
FROM (${labelled_trips})
WHERE payment_type IS NOT NULL
GROUP BY ALL
