-- The first qualifying copy of each event id.
SELECT DISTINCT ON (event_id) *
FROM bronze_events
WHERE trim(text, ' ') <> ''
      AND EXISTS (SELECT 1 FROM tech_keywords WHERE contains(lower(text), lower(keyword)))
ORDER BY kafka_timestamp, topic, "partition", "offset"
