SELECT trip_date, pulocationid, count(*) AS trips, sum(total_amount) AS total_amount
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM yellow_trips)
GROUP BY ALL
