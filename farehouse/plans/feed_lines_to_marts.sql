WITH green_trips AS (${green_csv_read}),
yellow_trips AS (${yellow_csv_read})
SELECT * FROM (${feeds_to_marts})
