SELECT * EXCLUDE (feed, kept)
FROM (${conformed_feeds})
WHERE kept
