-- The number under way can only rise at a pickup, so a day's peak lies at a pickup or at its midnight.
WITH rides AS (${timed_rides}),
moments AS (SELECT pickup_at AS moment FROM rides UNION SELECT dropoff_at::DATE::TIMESTAMP FROM rides)
SELECT moment::DATE AS service_date, count(*) AS peak_trips, moment AS peak_at
FROM moments
JOIN rides ON pickup_at <= moment AND moment < dropoff_at
GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY count(*) DESC, moment) = 1
