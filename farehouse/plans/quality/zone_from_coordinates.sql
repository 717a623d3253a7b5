WITH ends AS (
    SELECT 'pickup' AS side, pulocationid AS stated_id, pickup_longitude AS x, pickup_latitude AS y FROM green_trips
    UNION ALL
    SELECT 'dropoff', dolocationid, dropoff_longitude, dropoff_latitude FROM green_trips
),
edges AS (
    SELECT locationid, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM taxi_zones
    WHERE len(boundary) >= 3 AND len([c FOR c IN boundary IF isfinite(c.lon) AND isfinite(c.lat)]) = len(boundary)
),
inside AS (
    SELECT x, y, locationid
    FROM (SELECT DISTINCT x, y FROM ends WHERE isfinite(x) AND isfinite(y))
    JOIN edges ON y BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    GROUP BY ALL
    HAVING count(*) FILTER (
            (a.lat > y) <> (b.lat > y) AND x < a.lon + (y - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
        ) % 2 = 1
        OR bool_or(
            (b.lon - a.lon) * (y - a.lat) = (b.lat - a.lat) * (x - a.lon)
            AND x BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)
        )
)
SELECT side, stated_id, found_id, count(*) AS trips
FROM ends
LEFT JOIN (SELECT x, y, min(locationid) AS found_id FROM inside GROUP BY ALL) USING (x, y)
GROUP BY ALL
