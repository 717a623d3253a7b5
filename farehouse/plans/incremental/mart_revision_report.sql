WITH first_delivery AS (SELECT * FROM ready_trips WHERE received_at < DATE '2022-07-01'),
earlier AS (WITH ready_trips AS (FROM first_delivery) SELECT * FROM (${marts_batch})),
later AS (${marts_batch})
SELECT
    coalesce(e.mart, l.mart) AS mart,
    coalesce(e.group_value, l.group_value) AS group_value,
    e.measure AS earlier_measure,
    l.measure AS later_measure,
    l.measure - e.measure AS revision
FROM earlier AS e
FULL JOIN later AS l ON e.mart = l.mart AND e.group_value IS NOT DISTINCT FROM l.group_value
