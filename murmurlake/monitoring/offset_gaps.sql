-- Runs of offsets that Bronze lacks.
SELECT topic, "partition", lag("offset") OVER ascending + 1 AS first_missing,
       "offset" - 1 AS last_missing, "offset" - lag("offset") OVER ascending - 1 AS missing_count,
       lag(kafka_timestamp) OVER ascending AS before_time, kafka_timestamp AS after_time
FROM bronze_events
WINDOW ascending AS (PARTITION BY topic, "partition" ORDER BY "offset")
QUALIFY missing_count > 0
