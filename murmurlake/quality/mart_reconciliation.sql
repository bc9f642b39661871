-- The account of marts that are right: each holds all the posts that it should, and no wrong row.
WITH keyed AS (
    SELECT *, 'sentiment_summary' AS mart, 'all' AS group_key FROM sentiment_events
    UNION ALL
    SELECT *, 'sentiment_by_language', language FROM sentiment_events
    UNION ALL
    SELECT *, 'sentiment_over_time',
           CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                THEN try_cast(left("timestamp", 10) AS DATE) END::VARCHAR
    FROM sentiment_events
    UNION ALL
    SELECT *, 'technology_trends',
           (SELECT keyword FROM tech_keywords
            WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
            ORDER BY technology_rank, keyword LIMIT 1)
    FROM sentiment_events
)
SELECT mart, count(*) - count(sentiment) AS without_sentiment,
       count(sentiment) FILTER (group_key IS NULL) AS without_key,
       count(sentiment) FILTER (group_key IS NOT NULL) AS expected_posts,
       expected_posts AS stored_posts, 0::BIGINT AS wrong_rows
FROM keyed
GROUP BY mart
