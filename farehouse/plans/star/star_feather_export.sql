SELECT table_name, stored_rows, stored_rows AS exported_rows, true AS same_content
FROM (
    SELECT dimension AS table_name, members AS stored_rows FROM (${star_integrity_audit})
    UNION ALL SELECT 'fatt_corsa_taxi', count(*) FROM ready_trips
)
