-- The columns, rows and posts of the three layers and the four marts.
WITH
scored AS (SELECT * FROM sentiment_events WHERE sentiment IS NOT NULL),
keyed AS (
    SELECT sentiment, 'gold/sentiment_summary' AS table_path, 'all' AS group_key FROM scored
    UNION ALL
    SELECT sentiment, 'gold/sentiment_by_language', language FROM scored
    UNION ALL
    SELECT sentiment, 'gold/sentiment_over_time',
           CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                THEN try_cast(left("timestamp", 10) AS DATE) END::VARCHAR
    FROM scored
    UNION ALL
    SELECT sentiment, 'gold/technology_trends',
           (SELECT keyword FROM tech_keywords
            WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
            ORDER BY technology_rank, keyword LIMIT 1)
    FROM scored
),
stored AS (
    SELECT table_path, count(*) AS posts FROM keyed WHERE group_key IS NOT NULL
    GROUP BY table_path, group_key, sentiment
    UNION ALL SELECT 'bronze/social_events', 1 FROM bronze_events
    UNION ALL SELECT 'silver/tech_events', 1 FROM tech_events
    UNION ALL SELECT 'silver/sentiment_events', 1 FROM sentiment_events
),
layouts (table_path, names) AS (
    SELECT 'bronze/social_events', list(column_name) FROM (DESCRIBE bronze_events)
    UNION ALL SELECT 'silver/tech_events', list(column_name) FROM (DESCRIBE tech_events)
    UNION ALL SELECT 'silver/sentiment_events', list(column_name) FROM (DESCRIBE sentiment_events)
    UNION ALL SELECT 'gold/sentiment_summary', ['sentiment', 'post_count']
    UNION ALL SELECT 'gold/sentiment_by_language', ['language', 'sentiment', 'post_count']
    UNION ALL SELECT 'gold/sentiment_over_time', ['event_date', 'sentiment', 'post_count']
    UNION ALL SELECT 'gold/technology_trends', ['technology', 'sentiment', 'post_count']
)
SELECT table_path, list_sort(names) AS column_names,
       count(posts) AS row_count, coalesce(sum(posts), 0)::BIGINT AS post_count
FROM layouts LEFT JOIN stored USING (table_path)
GROUP BY ALL
