SELECT
    grouping(taxicolor, trip_type, vendorid, pu_borough)::INTEGER AS rolled_up,
    taxicolor, trip_type, vendorid, pu_borough,
    count(*) AS trips,
    sum(total_amount) AS revenue,
    avg(total_amount) AS mean_total,
    count(DISTINCT pu_location_id || ' ' || do_location_id) AS routes
FROM ready_trips
GROUP BY CUBE (taxicolor, trip_type, vendorid, pu_borough)
HAVING count(*) > 0
