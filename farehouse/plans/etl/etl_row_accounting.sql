SELECT
    feed,
    date_trunc('month', trip_date)::DATE AS trip_month,
    count(*) AS rows_read,
    count(*) FILTER (NOT kept) AS no_borough,
    count(*) FILTER (kept AND sink = 'reject') AS rejected,
    count(*) FILTER (kept AND sink = 'clean') AS clean,
    count(*) FILTER (kept AND durata_viaggio_secondi < 0) AS clean_negative,
    count(*) FILTER (kept AND durata_viaggio_secondi IS NULL) AS clean_no_duration
FROM (${conformed_feeds})
GROUP BY ALL
