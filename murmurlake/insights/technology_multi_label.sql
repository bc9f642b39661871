-- Posts per mentioned technology and sentiment, and those for which it is the main one.
WITH tagged AS (
    SELECT *, (SELECT keyword FROM tech_keywords
               WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
               ORDER BY technology_rank, keyword LIMIT 1) AS main
    FROM sentiment_events
    WHERE sentiment IS NOT NULL
)
SELECT keyword AS technology, sentiment, count(*) AS post_count,
       count(*) FILTER (keyword = main) AS first_match_count
FROM tagged
JOIN tech_keywords ON technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
GROUP BY ALL
