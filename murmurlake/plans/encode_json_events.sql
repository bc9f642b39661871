-- Each readable Bronze record as JSON.
SELECT DISTINCT topic, "partition", "offset",
       to_json(struct_pack(
           event_id, source, author_id, "timestamp", text, language, url, ingested_at
       ))::VARCHAR AS value
FROM bronze_events
WHERE coalesce(event_id, source, author_id, "timestamp", text, language, url, ingested_at)
      IS NOT NULL
