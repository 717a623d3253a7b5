WITH records AS (
    SELECT line_id, list(field ORDER BY field_no) AS f
    FROM (${typed_feed_fields}) field
    WHERE feed = 'yellow'
    GROUP BY line_id
    HAVING bool_and(is_valid)
)
SELECT
    line_id,
    f[1].as_double AS vendorid,
    f[2].as_text AS lpep_pickup_datetime,
    f[3].as_text AS lpep_dropoff_datetime,
    f[4].as_flag AS store_and_fwd_flag,
    f[5].as_bigint AS ratecodeid,
    f[6].as_bigint AS pulocationid,
    f[7].as_bigint AS dolocationid,
    f[8].as_double AS passenger_count,
    f[9].as_double AS trip_distance,
    f[10].as_double AS fare_amount,
    f[11].as_double AS extra,
    f[12].as_double AS mta_tax,
    f[13].as_double AS tip_amount,
    f[14].as_double AS tolls_amount,
    f[15].as_double AS improvement_surcharge,
    f[16].as_double AS total_amount,
    f[17].as_double AS payment_type,
    f[18].as_double AS trip_type,
    f[19].as_bigint AS locationid_x,
    f[20].as_text AS borough_do,
    f[21].as_text AS zone_do,
    f[22].as_text AS service_zone_do,
    f[23].as_bigint AS locationid_y,
    f[24].as_text AS borough_pu,
    f[25].as_text AS zone_pu,
    f[26].as_text AS service_zone_pu,
    f[27].as_date AS trip_date,
    f[28].as_bigint AS fiscalyear,
    f[29].as_bigint AS fiscalquarter,
    f[30].as_bigint AS fiscalmonthnumber,
    f[31].as_bigint AS fiscalmonthofquarter,
    f[32].as_bigint AS fiscalweekofyear,
    f[33].as_bigint AS dayofweek,
    f[34].as_text AS fiscalmonthname,
    f[35].as_text AS fiscalmonthyear,
    f[36].as_bigint AS fiscalquarteryear,
    f[37].as_bigint AS dayofmonthnumber,
    f[38].as_text AS dayname,
    f[39].as_text AS taxicolor
FROM records
