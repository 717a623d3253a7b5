SELECT 'DataMart_1' AS mart, fiscalmonthname AS group_value, len::DOUBLE AS measure FROM (${dm1_trips_per_month_left})
UNION ALL SELECT 'DataMart_2', zone, avg_total FROM (${dm2_mean_total_per_zone_left})
UNION ALL SELECT 'DataMart_3', taxi_color, avg_duration FROM (${dm3_mean_minutes_per_color_left})
UNION ALL SELECT 'DataMart_4', payment_type::VARCHAR, avg_tip FROM (${dm4_mean_tip_per_payment_left})
UNION ALL SELECT 'DataMart_5', borough, len FROM (${dm5_trips_per_dropoff_borough_left})
