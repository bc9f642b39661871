-- How the stored labels move when the linear model scores the posts again.
WITH
posts AS (SELECT text, sentiment AS old_sentiment FROM sentiment_events),
sums AS (
    SELECT text,
           coalesce(sum(neutral_weight), 0) AS neu,
           coalesce(sum(negative_weight), 0) AS neg,
           coalesce(sum(positive_weight), 0) AS pos
    FROM (SELECT text, unnest(regexp_extract_all(lower(text), '\p{L}+') || [NULL]) AS term
          FROM (SELECT DISTINCT text FROM posts))
    LEFT JOIN model_weights USING (term)
    GROUP BY text
),
scores AS (
    SELECT text,
           CASE best WHEN neu THEN 'neutral' WHEN neg THEN 'negative'
                ELSE 'positive' END AS sentiment,
           1 / (exp(neu - best) + exp(neg - best) + exp(pos - best)) AS sentiment_score
    FROM (SELECT *, greatest(neu, neg, pos) AS best FROM sums)
)
SELECT old_sentiment, sentiment AS new_sentiment, count(*) AS post_count,
       count(*) / sum(count(*)) OVER (PARTITION BY old_sentiment) AS share_of_old,
       avg(sentiment_score) AS mean_new_score
FROM posts JOIN scores USING (text)
GROUP BY old_sentiment, sentiment
