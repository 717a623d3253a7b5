-- The price per minute is the slope between what distance leaves unexplained of the fare and of the minutes.
WITH plausible AS (
    SELECT taxicolor, trip_distance AS miles, ride_seconds / 60 AS ride, fare_amount AS fare
    FROM (${parsed_trips})
    WHERE taxicolor IS NOT NULL AND ride_seconds BETWEEN 1 AND 10800
        AND trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0 AND fare_amount <= 500
),
beyond_distance AS (
    SELECT *, ride - regr_slope(ride, miles) OVER (PARTITION BY taxicolor) * miles AS extra_ride FROM plausible
),
with_minutes AS (
    SELECT
        *,
        CASE WHEN isfinite(extra_ride)
            AND covar_pop(extra_ride, extra_ride) OVER color > 1e-12 * var_pop(ride) OVER color
            THEN covar_pop(fare, extra_ride) OVER color / covar_pop(extra_ride, extra_ride) OVER color END AS per_minute
    FROM beyond_distance
    WINDOW color AS (PARTITION BY taxicolor)
),
fitted AS (
    SELECT
        *,
        regr_intercept(fare - per_minute * ride, miles) OVER color AS base_fare,
        regr_slope(fare - per_minute * ride, miles) OVER color AS per_mile
    FROM with_minutes
    WINDOW color AS (PARTITION BY taxicolor)
)
SELECT
    taxicolor,
    count(*) AS trips,
    avg(base_fare) AS base_fare,
    avg(per_mile) AS per_mile,
    avg(per_minute) AS per_minute,
    sqrt(avg((fare - base_fare - per_mile * miles - per_minute * ride) ** 2)) AS rmse
FROM fitted
GROUP BY taxicolor
HAVING count(*) >= 100
