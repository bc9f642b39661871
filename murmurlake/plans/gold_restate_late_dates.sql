-- The timeline with and without the last day's arrivals.
WITH dated AS (
    SELECT CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                THEN try_cast(left("timestamp", 10) AS DATE) END AS event_date,
           sentiment,
           (kafka_timestamp AT TIME ZONE 'UTC')::DATE AS arrival_date,
           arrival_date = max(arrival_date) OVER () AS is_new
    FROM sentiment_events
)
SELECT event_date, sentiment, count(*) FILTER (NOT is_new) AS previous_count,
       count(*) AS post_count,
       bool_or(bool_or(is_new)) OVER (PARTITION BY event_date) AS restated
FROM dated
WHERE event_date IS NOT NULL AND sentiment IS NOT NULL
GROUP BY event_date, sentiment
