WITH arrived AS (
    SELECT 'green' AS feed, trip_date, received_at FROM green_trips
    UNION ALL
    SELECT 'yellow', trip_date, received_at FROM yellow_trips
),
daily AS (SELECT feed, trip_date, count(*) AS trips FROM arrived WHERE trip_date IS NOT NULL GROUP BY ALL),
typical AS (SELECT feed, median(trips) AS typical_trips FROM arrived JOIN daily USING (feed, trip_date) GROUP BY ALL),
starts AS (
    SELECT feed, coalesce(min(trip_date) FILTER (trips >= greatest(0.1 * typical_trips, 2)), min(trip_date)) AS start
    FROM daily JOIN typical USING (feed)
    GROUP BY ALL
),
due AS (
    SELECT feed, start, unnest(range(start, today, INTERVAL 1 DAY))::DATE AS due_date
    FROM starts, (SELECT max(received_at)::DATE AS today FROM arrived)
),
compared AS (
    SELECT
        due.feed,
        due_date,
        coalesce(sum(trips) FILTER (trip_date = due_date), 0)::BIGINT AS trips,
        list_avg(max_by(trips, trip_date, 4) FILTER (trip_date < due_date)) AS expected
    FROM due LEFT JOIN daily
        ON due.feed = daily.feed AND dayofweek(due_date) = dayofweek(trip_date) AND trip_date BETWEEN start AND due_date
    GROUP BY ALL
)
SELECT
    feed,
    due_date AS trip_date,
    trips,
    expected,
    CASE
        WHEN expected IS NULL THEN NULL
        WHEN abs(trips - expected) <= greatest(expected / 2, 3 * sqrt(expected + 1)) THEN 'usual'
        WHEN trips < expected THEN 'short'
        ELSE 'surplus'
    END AS status
FROM compared
