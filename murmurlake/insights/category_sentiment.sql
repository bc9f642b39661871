-- Posts, authors and mood per keyword category.
WITH members AS (
    SELECT DISTINCT category, post, sentiment, author_id
    FROM (SELECT *, row_number() OVER () AS post FROM sentiment_events WHERE sentiment IS NOT NULL)
    JOIN tech_keywords ON contains(lower(text), lower(keyword))
)
SELECT category, count(post) AS post_count,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative,
       count(DISTINCT author_id) AS authors,
       (positive - negative) / nullif(post_count, 0) AS net_sentiment
FROM (SELECT DISTINCT category FROM tech_keywords) LEFT JOIN members USING (category)
GROUP BY category
