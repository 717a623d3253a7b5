SELECT 'DataMart_1' AS mart, nome_mese AS group_value, numero_corse::DOUBLE AS measure FROM (${dm1_trips_per_month})
UNION ALL SELECT 'DataMart_2', zone, media_importo FROM (${dm2_mean_total_per_zone})
UNION ALL SELECT 'DataMart_3', taxi_color, media_durata FROM (${dm3_mean_minutes_per_color})
UNION ALL SELECT 'DataMart_4', payment_type::VARCHAR, media_mancia FROM (${dm4_mean_tip_per_payment})
UNION ALL SELECT 'DataMart_5', borough, numero_corse FROM (${dm5_trips_per_dropoff_borough})
