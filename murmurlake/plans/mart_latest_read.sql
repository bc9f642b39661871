-- The four marts as of the last week of arrivals but one.
WITH
weekly AS (
    SELECT *, date_trunc('week', kafka_timestamp AT TIME ZONE 'UTC')::DATE AS monday
    FROM sentiment_events
),
scored AS (
    SELECT * FROM weekly WHERE sentiment IS NOT NULL AND monday < (SELECT max(monday) FROM weekly)
),
keyed AS (
    SELECT *, 'sentiment_summary' AS mart, 'all' AS group_key FROM scored
    UNION ALL
    SELECT *, 'sentiment_by_language', language FROM scored
    UNION ALL
    SELECT *, 'sentiment_over_time',
           CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                THEN try_cast(left("timestamp", 10) AS DATE) END::VARCHAR
    FROM scored
    UNION ALL
    SELECT *, 'technology_trends',
           (SELECT keyword FROM tech_keywords
            WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
            ORDER BY technology_rank, keyword LIMIT 1)
    FROM scored
)
SELECT (SELECT count(DISTINCT monday) - 2 FROM weekly) AS version,
       mart, group_key, sentiment, count(*) AS post_count
FROM keyed
WHERE group_key IS NOT NULL
GROUP BY mart, group_key, sentiment
