-- Posts per main technology and sentiment, in display order.
WITH tagged AS (
    SELECT *, (SELECT keyword FROM tech_keywords
               WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
               ORDER BY technology_rank, keyword LIMIT 1) AS technology
    FROM sentiment_events
)
SELECT technology, sentiment, count(*) AS post_count,
       row_number() OVER (ORDER BY count(*) DESC, technology, sentiment)::INT AS "position"
FROM tagged
WHERE technology IS NOT NULL AND sentiment IS NOT NULL
GROUP BY technology, sentiment
