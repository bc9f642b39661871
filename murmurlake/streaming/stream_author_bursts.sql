-- Sessions of at least three posts with gaps of at most ten minutes.
WITH
gaps AS (
    SELECT author_id, kafka_timestamp,
           epoch_us(kafka_timestamp) - lag(epoch_us(kafka_timestamp))
               OVER (PARTITION BY author_id ORDER BY kafka_timestamp) AS gap
    FROM tech_events
    WHERE author_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600000000)
                  OVER (PARTITION BY author_id ORDER BY kafka_timestamp) AS pauses
    FROM gaps
)
SELECT author_id, min(kafka_timestamp) AS session_start, max(kafka_timestamp) AS session_end,
       count(*) AS post_count
FROM numbered
GROUP BY author_id, pauses
HAVING post_count >= 3
