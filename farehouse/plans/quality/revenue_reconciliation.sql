WITH classified AS (
    SELECT
        date_trunc('month', trip_date)::DATE AS trip_month,
        total_amount,
        CASE
            WHEN total_amount < 0 THEN 'refund'
            WHEN row_number() OVER latest_charge_first = 1 THEN 'current'
            ELSE 'superseded'
        END AS kind
    FROM ready_trips
    WHERE isfinite(total_amount)
    WINDOW latest_charge_first AS (
        PARTITION BY vendorid, taxicolor, trip_date, time_pu, time_do, pu_location_id, do_location_id
        ORDER BY total_amount < 0, received_at DESC, total_amount DESC
    )
)
SELECT
    trip_month,
    count(*) AS all_rows,
    count(*) FILTER (kind = 'current') AS current_trips,
    count(*) FILTER (kind = 'superseded') AS superseded_rows,
    count(*) FILTER (kind = 'refund') AS refund_rows,
    sum(total_amount) AS all_amount,
    coalesce(sum(total_amount) FILTER (kind = 'current'), 0) AS current_amount,
    coalesce(sum(total_amount) FILTER (kind = 'superseded'), 0) AS superseded_amount,
    coalesce(sum(total_amount) FILTER (kind = 'refund'), 0) AS refund_amount
FROM classified
GROUP BY ALL
