SELECT
    trip_date,
    count(*) AS trips,
    year(trip_date) AS fiscalyear,
    quarter(trip_date) AS fiscalquarter,
    month(trip_date) AS fiscalmonthnumber,
    (month(trip_date) - 1) % 3 + 1 AS fiscalmonthofquarter,
    1 + len([d FOR d IN range(dayofyear(trip_date) - 1) IF dayofweek(trip_date - d::INTEGER) = 0]) AS fiscalweekofyear,
    dayofweek(trip_date) AS dayofweek,
    dayname(trip_date) AS dayname,
    monthname(trip_date) AS fiscalmonthname,
    strftime(trip_date, '%b ') || year(trip_date) AS fiscalmonthyear,
    'Q' || quarter(trip_date) || ' ' || year(trip_date) AS fiscalquarteryear,
    day(trip_date) AS dayofmonthnumber
FROM green_trips
WHERE trip_date IS NOT NULL
GROUP BY trip_date
