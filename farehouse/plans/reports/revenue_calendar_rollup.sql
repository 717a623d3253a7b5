SELECT
    ['day', 'month', 'quarter', 'year', 'all'][bit_count(grouping(anno, trimestre, mese, giorno_mese)) + 1] AS grain,
    anno, trimestre, mese, giorno_mese,
    count(*) AS trips,
    sum(passenger_count)::BIGINT AS passengers,
    sum(trip_distance) AS distance,
    sum(total_amount) AS revenue
FROM (
    SELECT
        *, year(trip_date)::INTEGER AS anno, quarter(trip_date)::INTEGER AS trimestre,
        month(trip_date)::INTEGER AS mese, day(trip_date)::INTEGER AS giorno_mese
    FROM ready_trips
    WHERE trip_date IS NOT NULL
)
GROUP BY ROLLUP (anno, trimestre, mese, giorno_mese)
