SELECT
    pu_borough,
    dayofweek(trip_date)::INTEGER AS giorno_settimana,
    fascia_pu,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY pu_borough) AS borough_share,
    avg(total_amount) AS mean_total
FROM (${parsed_trips})
GROUP BY pu_borough, giorno_settimana, fascia_pu
