SELECT * EXCLUDE (received_at), min(received_at) AS received_at, count(*) AS copies
FROM ready_trips
GROUP BY ALL
