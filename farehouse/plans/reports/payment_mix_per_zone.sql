SELECT
    pu_location_id,
    count(*) FILTER (payment_code = 1) AS card_trips,
    count(*) FILTER (payment_code = 2) AS cash_trips,
    count(*) FILTER (payment_code = 3) AS no_charge_trips,
    count(*) FILTER (payment_code = 4) AS dispute_trips,
    count(*) FILTER (payment_code IS NULL OR payment_code NOT BETWEEN 1 AND 4) AS other_trips,
    sum(tip_amount) FILTER (rated) / sum(fare_amount) FILTER (rated) AS card_tip_rate
FROM (
    SELECT *, payment_code = 1 AND isfinite(fare_amount) AND fare_amount > 0 AND isfinite(tip_amount) AS rated
    FROM (${parsed_trips})
)
GROUP BY ALL
