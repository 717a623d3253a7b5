WITH records AS (
    SELECT line_id, list(field ORDER BY field_no) AS f
    FROM (${typed_feed_fields}) field
    WHERE feed = 'green'
    GROUP BY line_id
    HAVING bool_and(is_valid)
)
SELECT
    line_id,
    f[1].as_bigint AS vendorid,
    f[2].as_text AS pickup_datetime,
    f[3].as_text AS dropoff_datetime,
    f[4].as_flag AS store_and_fwd_flag,
    f[5].as_bigint AS rate_code,
    f[6].as_double AS pickup_longitude,
    f[7].as_double AS pickup_latitude,
    f[8].as_double AS dropoff_longitude,
    f[9].as_double AS dropoff_latitude,
    f[10].as_bigint AS passenger_count,
    f[11].as_double AS trip_distance,
    f[12].as_double AS fare_amount,
    f[13].as_double AS extra,
    f[14].as_double AS mta_tax,
    f[15].as_double AS tip_amount,
    f[16].as_double AS tolls_amount,
    f[17].as_double AS ehail_fee,
    f[18].as_double AS improvement_surcharge,
    f[19].as_double AS total_amount,
    f[20].as_bigint AS payment_type,
    f[21].as_bigint AS trip_type,
    f[22].as_text AS taxicolor,
    f[23].as_date AS trip_date,
    f[24].as_bigint AS pulocationid,
    f[25].as_text AS pickup_borough,
    f[26].as_text AS pickup_zone,
    f[27].as_bigint AS dolocationid,
    f[28].as_text AS dropoff_borough,
    f[29].as_text AS dropoff_zone
FROM records
