-- What Bronze holds per arrival day, which compaction must not change.
SELECT (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date, count(*) AS row_count,
       count(DISTINCT (topic, "partition", "offset")) AS records,
       coalesce(sum(length(text)), 0)::BIGINT AS text_chars,
       min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
FROM bronze_events
GROUP BY ALL
