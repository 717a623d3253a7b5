WITH partnered AS (
    SELECT
        pu_location_id,
        count(*) OVER (
            PARTITION BY pu_location_id, do_location_id ORDER BY pickup_at
            RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
        ) - 1 AS partners
    FROM (${parsed_trips})
    WHERE pickup_at IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
)
SELECT
    pu_location_id,
    count(*) AS trips,
    count(*) FILTER (partners > 0) AS shareable,
    (sum(partners) // 2)::BIGINT AS partner_pairs
FROM partnered
GROUP BY ALL
