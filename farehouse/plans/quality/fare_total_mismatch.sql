WITH gaps AS (
    SELECT
        vendorid,
        date_trunc('month', trip_date)::DATE AS trip_month,
        abs(round(total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount - improvement_surcharge, 6))
            AS gap
    FROM ready_trips
)
SELECT
    vendorid,
    trip_month,
    count(*) AS trips,
    count(*) FILTER (isfinite(gap)) AS checked,
    count(*) FILTER (isfinite(gap) AND gap > 0.01) AS mismatched,
    coalesce(sum(gap) FILTER (isfinite(gap) AND gap > 0.01), 0) AS gap_amount
FROM gaps
GROUP BY ALL
