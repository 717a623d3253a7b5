SELECT *, least(refunds, charges) AS matched, greatest(refunds - charges, 0) AS unmatched_refunds
FROM (
    SELECT
        vendorid, taxicolor, trip_date, time_pu, time_do, pu_location_id, do_location_id,
        abs(total_amount) AS amount,
        count(*) FILTER (total_amount < 0) AS refunds,
        count(*) FILTER (total_amount > 0) AS charges
    FROM ready_trips
    WHERE isfinite(total_amount)
    GROUP BY ALL
)
WHERE refunds > 0
