WITH months AS (
    SELECT
        pu_location_id, date_trunc('month', trip_date)::DATE AS trip_month,
        count(*) AS trips, sum(total_amount) AS revenue
    FROM ready_trips
    WHERE trip_date IS NOT NULL AND pu_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    pu_location_id,
    m.trip_month,
    m.trips,
    m.trips / max(e.trips) FILTER (date_diff('month', e.trip_month, m.trip_month) = 1) - 1 AS month_growth,
    m.trips / max(e.trips) FILTER (date_diff('month', e.trip_month, m.trip_month) = 12) - 1 AS year_growth,
    sum(e.revenue) FILTER (year(e.trip_month) = year(m.trip_month)) AS revenue_ytd
FROM months m
JOIN months e USING (pu_location_id)
WHERE e.trip_month <= m.trip_month
GROUP BY pu_location_id, m.trip_month, m.trips
