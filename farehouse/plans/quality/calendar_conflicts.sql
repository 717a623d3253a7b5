WITH stated AS (
    SELECT
        trip_date,
        unnest([
            'fiscalyear', 'fiscalquarter', 'fiscalmonthnumber', 'dayofweek', 'dayofmonthnumber',
            'dayname', 'fiscalmonthname'
        ]) AS attribute,
        unnest([fiscalyear, fiscalquarter, fiscalmonthnumber, dayofweek, dayofmonthnumber, NULL, NULL]) AS number,
        unnest([NULL, NULL, NULL, NULL, NULL, dayname, fiscalmonthname]) AS word
    FROM ready_trips
    WHERE trip_date IS NOT NULL
)
SELECT
    trip_date,
    attribute,
    coalesce(number::VARCHAR, word) AS attribute_value,
    count(*) AS trips,
    coalesce(number = min(number) OVER rivals, word = min(word) OVER rivals) AS chosen
FROM stated
WHERE number IS NOT NULL OR word IS NOT NULL
GROUP BY trip_date, attribute, number, word
WINDOW rivals AS (PARTITION BY trip_date, attribute)
QUALIFY count(*) OVER rivals > 1
