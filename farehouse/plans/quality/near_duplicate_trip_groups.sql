WITH RECURSIVE points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (
        SELECT vendorid, taxicolor, pu_location_id, do_location_id, pickup_at, ride_seconds, count(*) AS trips
        FROM (${parsed_trips})
        WHERE pickup_at IS NOT NULL AND ride_seconds IS NOT NULL
            AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
        GROUP BY ALL
    )
),
links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM points a
    JOIN points b USING (pu_location_id, do_location_id)
    WHERE a.vendorid IS NOT DISTINCT FROM b.vendorid
        AND a.taxicolor IS NOT DISTINCT FROM b.taxicolor
        AND abs(date_diff('second', a.pickup_at, b.pickup_at)) <= 5
        AND abs(a.ride_seconds::HUGEINT - b.ride_seconds) <= 5
),
reached(id, other) AS (
    SELECT id, id FROM points
    UNION
    SELECT id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT
    vendorid, taxicolor, pu_location_id, do_location_id,
    min(pickup_at) AS first_pickup,
    max(pickup_at) AS last_pickup,
    first(ride_seconds ORDER BY pickup_at, ride_seconds) AS first_ride_seconds,
    sum(trips)::BIGINT AS trips
FROM points
JOIN (SELECT id, min(other) AS component FROM reached GROUP BY id) USING (id)
GROUP BY vendorid, taxicolor, pu_location_id, do_location_id, component
HAVING sum(trips) > 1
