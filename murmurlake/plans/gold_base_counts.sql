-- Posts by day, language, technology and sentiment, nulls included.
WITH described AS (
    SELECT CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') AND "timestamp" >= '0001'
                THEN try_cast(left("timestamp", 10) AS DATE) END AS event_date,
           language,
           (SELECT keyword FROM tech_keywords
            WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
            ORDER BY technology_rank, keyword LIMIT 1) AS technology,
           sentiment
    FROM sentiment_events
)
SELECT *, count(*) AS post_count FROM described GROUP BY ALL
