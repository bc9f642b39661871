-- Posts per day of writing and sentiment, in display order.
WITH dated AS (
    SELECT *, CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                   THEN try_cast(left("timestamp", 10) AS DATE) END AS event_date
    FROM sentiment_events
)
SELECT event_date, sentiment, count(*) AS post_count,
       row_number() OVER (ORDER BY event_date, count(*) DESC, sentiment)::INT AS "position"
FROM dated
WHERE event_date IS NOT NULL AND sentiment IS NOT NULL
GROUP BY event_date, sentiment
