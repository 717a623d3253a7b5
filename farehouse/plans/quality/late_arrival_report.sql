SELECT
    date_trunc('month', trip_date)::DATE AS trip_month,
    taxicolor,
    count(*) AS trips,
    count(*) FILTER (lag < 0) AS future_dated,
    count(*) FILTER (lag > 1) AS late,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_lag_days,
    max(lag) AS max_lag_days
FROM (SELECT *, (received_at::DATE - trip_date)::INTEGER AS lag FROM ready_trips)
WHERE trip_date IS NOT NULL
GROUP BY ALL
