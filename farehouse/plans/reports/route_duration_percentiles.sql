SELECT
    pu_location_id,
    do_location_id,
    len(rides) AS trips,
    rides[(trips * 50 + 99) // 100] AS p50_seconds,
    rides[(trips * 90 + 99) // 100] AS p90_seconds,
    rides[(trips * 99 + 99) // 100] AS p99_seconds
FROM (
    SELECT pu_location_id, do_location_id, list_sort(list(ride_seconds)) AS rides
    FROM (${parsed_trips})
    WHERE ride_seconds > 0 AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
    GROUP BY ALL
)
