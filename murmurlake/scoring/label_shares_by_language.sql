-- The true shares that the sample estimates, from scoring every post.
WITH
posts AS (SELECT * FROM tech_events WHERE language IS NOT NULL),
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
SELECT language, count(*) AS post_count, least(count(*), 2000) AS sampled,
       avg((sentiment = 'positive')::INT) AS positive_share,
       avg((sentiment = 'neutral')::INT) AS neutral_share,
       avg((sentiment = 'negative')::INT) AS negative_share
FROM posts JOIN scores USING (text)
GROUP BY language
