-- Naive Bayes log-likelihoods of the terms in at least five labelled posts.
WITH
occurrences AS (
    SELECT post, sentiment, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term
    FROM (SELECT *, row_number() OVER () AS post FROM sentiment_events)
    WHERE sentiment IN ('positive', 'neutral', 'negative')
),
counts AS (
    SELECT term, count(DISTINCT post) AS post_count,
           count(*) FILTER (sentiment = 'positive') AS positive,
           count(*) FILTER (sentiment = 'neutral') AS neutral,
           count(*) FILTER (sentiment = 'negative') AS negative
    FROM occurrences
    GROUP BY term
    HAVING post_count >= 5
)
SELECT term, post_count,
       ln((negative + 1) / sum(negative + 1) OVER ()) AS negative_weight,
       ln((neutral + 1) / sum(neutral + 1) OVER ()) AS neutral_weight,
       ln((positive + 1) / sum(positive + 1) OVER ()) AS positive_weight
FROM counts
