SELECT
    r.vendorid, r.taxicolor, r.trip_date, r.time_pu, r.time_do, r.pu_location_id, r.do_location_id,
    -r.total_amount AS amount,
    r.received_at AS refund_received_at,
    max(c.received_at) FILTER (c.received_at BETWEEN r.received_at - INTERVAL 30 DAY AND r.received_at)
        AS charge_received_at
FROM ready_trips r
LEFT JOIN ready_trips c
    ON c.total_amount = -r.total_amount
    AND c.vendorid IS NOT DISTINCT FROM r.vendorid
    AND c.taxicolor IS NOT DISTINCT FROM r.taxicolor
    AND c.trip_date IS NOT DISTINCT FROM r.trip_date
    AND c.time_pu IS NOT DISTINCT FROM r.time_pu
    AND c.time_do IS NOT DISTINCT FROM r.time_do
    AND c.pu_location_id IS NOT DISTINCT FROM r.pu_location_id
    AND c.do_location_id IS NOT DISTINCT FROM r.do_location_id
WHERE r.total_amount < 0 AND isfinite(r.total_amount)
GROUP BY ALL
