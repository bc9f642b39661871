-- The five surest positive and negative posts per main technology.
WITH tagged AS (
    SELECT *, (SELECT keyword FROM tech_keywords
               WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
               ORDER BY technology_rank, keyword LIMIT 1) AS technology
    FROM sentiment_events
    WHERE sentiment IN ('positive', 'negative') AND sentiment_score BETWEEN 0 AND 1
)
SELECT technology, sentiment,
       row_number() OVER (
           PARTITION BY technology, sentiment
           ORDER BY sentiment_score DESC, kafka_timestamp, topic, "partition", "offset"
       )::INT AS "position",
       event_id, author_id, text, sentiment_score
FROM tagged
WHERE technology IS NOT NULL
QUALIFY "position" <= 5
