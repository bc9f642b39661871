-- The ten main technologies with most scored posts.
WITH tagged AS (
    SELECT *, (SELECT keyword FROM tech_keywords
               WHERE technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
               ORDER BY technology_rank, keyword LIMIT 1) AS technology
    FROM sentiment_events
)
SELECT technology, row_number() OVER (ORDER BY count(*) DESC, technology)::INT AS "position",
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(*) AS total
FROM tagged
WHERE technology IS NOT NULL AND sentiment IS NOT NULL
GROUP BY technology
QUALIFY "position" <= 10
