WITH ends AS (
    SELECT 'pickup' AS side, pu_location_id AS location_id, pu_borough AS area, pu_zone AS zone FROM ready_trips
    UNION ALL
    SELECT 'dropoff', do_location_id, do_borough, do_zone FROM ready_trips
)
SELECT
    side,
    location_id,
    CASE
        WHEN location_id IS NULL THEN 'no_id'
        WHEN locationid IS NULL THEN 'unlisted'
        WHEN area IS NOT DISTINCT FROM borough AND zone IS NOT DISTINCT FROM zone_name THEN 'match'
        WHEN coalesce(area, '') = '' OR coalesce(zone, '') = '' THEN 'missing'
        WHEN lower(nfc_normalize(trim(area, ' '))) = lower(nfc_normalize(trim(borough, ' ')))
            AND lower(nfc_normalize(trim(zone, ' '))) = lower(nfc_normalize(trim(zone_name, ' '))) THEN 'spelling'
        ELSE 'different'
    END AS status,
    count(*) AS trips
FROM ends
LEFT JOIN taxi_zones ON locationid = location_id
GROUP BY ALL
