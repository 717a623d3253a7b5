SELECT
    coalesce(s.mart, l.mart) AS mart,
    coalesce(s.group_value, l.group_value) AS group_value,
    s.measure AS strict_measure,
    l.measure AS left_measure,
    l.measure - s.measure AS gap
FROM (${marts_batch}) AS s
FULL JOIN (${marts_batch_left}) AS l ON s.mart = l.mart AND s.group_value IS NOT DISTINCT FROM l.group_value
