-- One Bronze row per topic record.
WITH
records AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS event
    FROM (SELECT *, try_cast(try(decode(value)) AS JSON) AS parsed FROM topic_records)
)
SELECT event ->> 'event_id' AS event_id, event ->> 'source' AS source,
       event ->> 'author_id' AS author_id, event ->> 'timestamp' AS "timestamp",
       event ->> 'text' AS text, event ->> 'language' AS language,
       event ->> 'url' AS url, event ->> 'ingested_at' AS ingested_at,
       topic, "partition", "offset", records."timestamp" AS kafka_timestamp
FROM records
