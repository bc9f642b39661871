-- Confidence in ten buckets per language and label.
WITH counts AS (
    SELECT language, sentiment, least(floor(sentiment_score * 10), 9)::INT AS bucket,
           count(*) AS post_count, avg(sentiment_score) AS mean_score
    FROM sentiment_events
    WHERE sentiment IS NOT NULL AND sentiment_score BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT *, sum(post_count) OVER (PARTITION BY language, sentiment ORDER BY bucket)
          / sum(post_count) OVER (PARTITION BY language, sentiment) AS cumulative_share
FROM counts
