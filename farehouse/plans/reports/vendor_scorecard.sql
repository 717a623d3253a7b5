SELECT
    trip_month,
    vendorid,
    count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY trip_month) AS market_share,
    sum(total_amount) AS revenue,
    avg(passenger_count) AS mean_passengers,
    count(*) FILTER (store_and_fwd_flag = 'Y') / nullif(count(store_and_fwd_flag), 0) AS forwarded_share
FROM (${parsed_trips})
GROUP BY trip_month, vendorid
