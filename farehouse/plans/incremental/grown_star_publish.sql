-- After each delivery, the star is that of all trips so far.
WITH first_trips AS (FROM ready_trips WHERE received_at < '2022-01-01'),
second_trips AS (FROM ready_trips WHERE received_at < '2022-07-01'),
members AS (
    SELECT 1 AS delivery, * FROM (WITH ready_trips AS (FROM first_trips) FROM (${member_usage}))
    UNION ALL
    SELECT 2, * FROM (WITH ready_trips AS (FROM second_trips) FROM (${member_usage}))
    UNION ALL
    SELECT 3, * FROM (${member_usage})
),
star_tables AS (
    SELECT unnest([
        'fatt_corsa_taxi', 'dim_data', 'dim_zona_pickup', 'dim_zona_dropoff', 'dim_tempo_pickup', 'dim_tempo_dropoff',
        'dim_taxi', 'dim_pagamento', 'dim_fornitore'
    ]) AS table_name
)
SELECT
    delivery,
    table_name,
    if(table_name = 'fatt_corsa_taxi', sum(trips), count(trips))::BIGINT AS n_rows,
    n_rows AS n_ids,
    coalesce(sum(trips), 0)::BIGINT AS trips,
    sum(total_amount) AS total_amount
FROM (FROM (VALUES (1), (2), (3)) AS deliveries(delivery), star_tables)
LEFT JOIN members USING (delivery, table_name)
GROUP BY delivery, table_name
