-- Runs of hours in which at least 5 posts mention a technology, 60% of them negative.
WITH
bad AS (
    SELECT keyword AS technology, floor(epoch_us(kafka_timestamp) / 3600e6) AS hour_number,
           count(*) AS posts, count(*) FILTER (sentiment = 'negative') AS negatives
    FROM sentiment_events
    JOIN tech_keywords ON technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
    WHERE sentiment IS NOT NULL
    GROUP BY ALL
    HAVING posts >= 5 AND negatives * 100 >= posts * 60
),
runs AS (
    SELECT *, hour_number - row_number() OVER (PARTITION BY technology ORDER BY hour_number) AS run
    FROM bad
)
SELECT technology,
       to_timestamp(min(hour_number) * 3600) AS alert_start,
       to_timestamp((max(hour_number) + 1) * 3600) AS alert_end,
       sum(posts)::BIGINT AS post_count, sum(negatives)::BIGINT AS negative_count
FROM runs
GROUP BY technology, run
