-- Bronze's ids with more than one row.
SELECT event_id, count(*) AS row_count,
       count(DISTINCT (topic, "partition", "offset")) AS records,
       count(DISTINCT (author_id, text)) AS variants,
       CASE WHEN variants > 1 THEN 'id_collision' WHEN records > 1 THEN 'redelivery'
            ELSE 'repeated_row' END AS kind,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM bronze_events
GROUP BY event_id
HAVING row_count > 1
