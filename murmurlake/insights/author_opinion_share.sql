-- Authors for and against each technology.
WITH votes AS (
    SELECT keyword AS technology, author_id,
           sum(CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS balance
    FROM sentiment_events
    JOIN tech_keywords ON technology_rank IS NOT NULL AND contains(lower(text), lower(keyword))
    WHERE author_id IS NOT NULL AND sentiment IN ('positive', 'neutral', 'negative')
    GROUP BY ALL
)
SELECT technology, count(*) AS authors,
       count(*) FILTER (balance > 0) AS positive_authors,
       count(*) FILTER (balance = 0) AS neutral_authors,
       count(*) FILTER (balance < 0) AS negative_authors,
       100 * positive_authors / authors AS positive_pct,
       100 * negative_authors / authors AS negative_pct
FROM votes
GROUP BY technology
