-- Extends the improved paths by one link at a time until none improves.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT pu_location_id AS from_id, do_location_id AS to_id, p50_seconds AS direct_seconds
    FROM (${route_duration_percentiles})
    WHERE trips >= 3 AND pu_location_id <> do_location_id
),
paths(from_id, to_id, best) USING KEY (from_id, to_id) AS (
    SELECT from_id, to_id, [direct_seconds, 1] FROM links
    UNION ALL
    SELECT longer.*
    FROM (
        SELECT paths.from_id, links.to_id, min([best[1] + direct_seconds, best[2] + 1]) AS best
        FROM paths
        JOIN links ON links.from_id = paths.to_id AND links.to_id <> paths.from_id
        GROUP BY ALL
    ) longer
    LEFT JOIN recurring.paths known USING (from_id, to_id)
    WHERE known.best IS NULL OR longer.best < known.best
)
SELECT from_id, to_id, best[1] AS best_seconds, best[2]::INTEGER AS legs, direct_seconds
FROM paths
LEFT JOIN links USING (from_id, to_id)
