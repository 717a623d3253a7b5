WITH names(position, dimension) AS (
    VALUES (1, 'dim_data'), (2, 'dim_zona_pickup'), (3, 'dim_zona_dropoff'), (4, 'dim_tempo_pickup'),
        (5, 'dim_tempo_dropoff'), (6, 'dim_taxi'), (7, 'dim_pagamento'), (8, 'dim_fornitore')
),
natural_keys AS (
    SELECT
        total_amount,
        unnest(range(1, 9)) AS position,
        unnest([
            [trip_date::VARCHAR],
            [pu_location_id::VARCHAR, pu_borough, pu_zone],
            [do_location_id::VARCHAR, do_borough, do_zone],
            [ora_pu::VARCHAR, minuto_pu::VARCHAR],
            [ora_do::VARCHAR, minuto_do::VARCHAR],
            [taxicolor, trip_type],
            [payment_code::VARCHAR],
            [vendorid::VARCHAR]
        ]) AS natural_key
    FROM (${parsed_trips})
),
judged AS (SELECT *, list_count(natural_key) = len(natural_key) AS complete FROM natural_keys)
SELECT
    dimension,
    count(DISTINCT natural_key) FILTER (complete OR dimension NOT LIKE 'dim_zona%') AS members,
    count(DISTINCT natural_key) FILTER (NOT complete AND dimension NOT LIKE 'dim_zona%') AS unused_members,
    count(*) FILTER (complete) AS matched_trips,
    count(*) FILTER (NOT complete) AS null_key_trips,
    coalesce(sum(total_amount) FILTER (NOT complete), 0) AS null_key_amount,
    0::BIGINT AS dangling_trips,
    0::BIGINT AS repeated_ids
FROM names
LEFT JOIN judged USING (position)
GROUP BY dimension
