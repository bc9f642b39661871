-- The linear model's verdict on the 50 newest Silver posts.
WITH
posts AS (
    SELECT * FROM tech_events
    ORDER BY kafka_timestamp DESC, topic DESC, "partition" DESC, "offset" DESC
    LIMIT 50
),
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
SELECT topic, "partition", "offset", event_id, language, left(text, 300) AS text_preview,
       sentiment, round(sentiment_score, 4) AS sentiment_score
FROM posts JOIN scores USING (text)
