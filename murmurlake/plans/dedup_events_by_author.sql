-- The first row of each author and id, and the number of its rows.
SELECT DISTINCT ON (author_id, event_id) *,
       count(*) OVER (PARTITION BY author_id, event_id) AS copies
FROM bronze_events
ORDER BY kafka_timestamp, topic, "partition", "offset"
