-- Each stage's star is that of the trips then present.
WITH withdrawn AS (FROM ready_trips WHERE received_at < '2022-01-01' OR received_at >= '2022-07-01'),
corrected AS (FROM withdrawn UNION ALL FROM corrected_trips)
SELECT * REPLACE (round(total_amount, 6) AS total_amount)
FROM (
    SELECT 'loaded' AS stage, * FROM (${member_usage})
    UNION ALL
    SELECT 'withdrawn', * FROM (WITH ready_trips AS (FROM withdrawn) FROM (${member_usage}))
    UNION ALL
    SELECT 'corrected', * FROM (WITH ready_trips AS (FROM corrected) FROM (${member_usage}))
)
