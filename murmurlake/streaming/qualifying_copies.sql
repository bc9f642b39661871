-- Each id's qualifying rows, and the time from the first of them to the last.
SELECT event_id, count(*) AS copies,
       (epoch_us(max(kafka_timestamp)) - epoch_us(min(kafka_timestamp))) / 1e6 AS span_seconds
FROM bronze_events
WHERE trim(text, ' ') <> ''
      AND EXISTS (SELECT 1 FROM tech_keywords WHERE contains(lower(text), lower(keyword)))
GROUP BY event_id
