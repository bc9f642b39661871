-- What each week of arrivals changes in the technology mart.
WITH
tagged AS (
    SELECT dense_rank() OVER (
               ORDER BY date_trunc('week', kafka_timestamp AT TIME ZONE 'UTC')::DATE) - 1
               AS version,
           (SELECT keyword FROM tech_keywords
            WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
            ORDER BY technology_rank, keyword LIMIT 1) AS technology,
           sentiment
    FROM sentiment_events
),
counts AS (
    SELECT version, technology, sentiment, count(*) AS added,
           sum(count(*)) OVER (PARTITION BY technology, sentiment ORDER BY version)::BIGINT AS posts
    FROM tagged
    WHERE technology IS NOT NULL AND sentiment IS NOT NULL
    GROUP BY version, technology, sentiment
)
SELECT version, technology, sentiment, posts - added AS previous_count, posts AS post_count,
       CASE WHEN posts = added THEN 'insert' ELSE 'update' END AS change_type
FROM counts
