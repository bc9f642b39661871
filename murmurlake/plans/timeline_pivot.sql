-- A row per day of writing, and a column per class.
SELECT CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
            THEN try_cast(left("timestamp", 10) AS DATE) END AS event_date,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative
FROM sentiment_events
WHERE event_date IS NOT NULL AND sentiment IS NOT NULL
GROUP BY ALL
